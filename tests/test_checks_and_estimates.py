"""Values of the input checks, the estimates for very large tables, the report order and the cluster keywords."""

import csv

import pytest
from pyspark.sql import functions as F

from conftest import duck, sf_dir
from fleetlens.plans import finance, operations
from fleetlens.sources.jobs import validate_input_job
from fleetlens.sources.tables import load_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_violations_are_counted(spark, scale):
    got = {(r.table_name, r.check_name): r.violation_count for r in validate_input_job(spark, sf_dir(scale)).collect()}
    con = duck(sf_dir(scale))
    for table, key in (("trips", "operational_id"), ("maintenance", "maintenance_id"), ("finance", "finance_id")):
        assert got[table, "duplicate_id"] == con.sql(f"SELECT COUNT(*) - COUNT(DISTINCT {key}) FROM {table}").fetchall()[0][0]
        assert got[table, "missing_columns"] == 0
    for table in ("trips", "maintenance"):
        assert got[table, "null_date"] == con.sql(f"SELECT COUNT(*) FROM {table} WHERE date IS NULL").fetchall()[0][0]


def test_usage_quartiles_are_close_in_rank(spark):
    src = sf_dir("sf0.01")
    for r in finance.budget_usage_quantiles_approx_job(spark, src).collect():
        usage = "FROM finance WHERE isfinite(budget_usage_pct) AND budget_category = ?"
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)):
            below, up_to = duck(src).execute(
                f"SELECT AVG((budget_usage_pct < ?)::INT), AVG((budget_usage_pct <= ?)::INT) {usage}",
                [value, value, r.budget_category],
            ).fetchall()[0]
            assert below - 0.005 <= q <= up_to + 0.005


def test_estimated_delay_risk_is_close(spark):
    trips = load_table(spark, sf_dir("sf0.01"), "trips")
    keys = list(operations.DELAY_KEYS)
    exact = operations.delay_risk_rule(trips).select(*keys, F.col("avg_delay_risk_probability").alias("exact"), "trip_count")
    both = operations.delay_risk_rule_approx(trips).drop("trip_count").join(exact, keys)
    assert both.count() == exact.count()
    assert both.where("abs(avg_delay_risk_probability - exact) > 0.02").isEmpty()
