import numpy as np
from pyspark.sql import functions as F

from conftest import sf_dir
from fleetlens.plans import finance
from fleetlens.sources.tables import load_table


def test_budget_model_totals_match_rule(spark):
    fin = load_table(spark, sf_dir("sf0.01"), "finance")
    keys = ["budget_category", "budget_status"]
    model = finance.budget_anomalies_model(fin).groupBy(*keys).agg(
        F.sum("record_count").alias("n"), F.sum("budget_amount").alias("b"))
    rule = finance.budget_anomalies_rule(fin).groupBy(*keys).agg(
        F.sum("record_count").alias("n"), F.sum("budget_amount").alias("b"))
    assert sorted(map(tuple, model.collect())) == sorted(map(tuple, rule.collect()))


def test_small_tables_use_the_rule(spark):
    fin = load_table(spark, sf_dir("sf0.001"), "finance").limit(20)
    got = finance.budget_isolation_scores(fin).select("finance_id", "anomaly_score").collect()
    want = finance.budget_zscore_scores(fin).select("finance_id", "anomaly_score").collect()
    assert sorted(got) == sorted(want)
