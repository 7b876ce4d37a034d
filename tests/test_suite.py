import tempfile

import pytest

from conftest import assert_same_rows, sf_dir
from fleetlens.plans import suite
from fleetlens.plans.reference_sql import reference_sql
from fleetlens.sources.tables import load_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_metrics_match_reference_sql(spark, scale):
    src = sf_dir(scale)
    assert_same_rows(suite.model_metrics_rule_job(spark, src), reference_sql("model_metrics_rule"), src)


def test_family_counts_add_up(spark):
    tables = load_tables(spark, sf_dir("sf0.001"), ["finance"])
    fam = suite.finance_family(tables["finance"], "rule")
    fin = tables["finance"].filter("sales_channel is not null and settlement_status is not null")
    total = fin.count()
    assert fam.reports["I3_1_settlement_recon"].agg({"transaction_count": "sum"}).collect()[0][0] == total


def test_quarantined_run_writes_everything(spark):
    out = tempfile.mkdtemp(prefix="fleetlens-test-") + "/run"
    metrics = suite.run_all_reports_quarantined(spark, sf_dir("sf0.001"), out, method="rule").collect()
    assert [m.info_code for m in metrics] == sorted(suite.METRICS)
    import glob
    names = {p.rsplit("/", 1)[1] for p in glob.glob(out + "/*")}
    assert {"I1_1_forecast_demand", "I3_3_budget_anomalies", "model_metrics", "readme", "quarantine", "valid"} <= names


def test_manifest_lists_every_file(spark):
    import os

    items = {r["item"]: r["value"] for r in suite.run_manifest_job(spark, sf_dir("sf0.001")).collect()}
    files = [v for k, v in items.items() if k.startswith("csv_I")]
    assert len(set(files)) == 9 and all(map(os.path.isfile, files))
    assert items["forecast_horizon_days"] == "7" and items["source_dataset"] == sf_dir("sf0.001")


def test_quarantine_writes_all_rows(spark, tmp_path):
    from fleetlens.sources.jobs import quarantine_invalid_rows_job

    for _ in range(2):  # a second run replaces the first one's rows
        counts = quarantine_invalid_rows_job(spark, sf_dir("sf0.001"), str(tmp_path)).collect()
        for name, table in load_tables(spark, sf_dir("sf0.001")).items():
            by_outcome = {r.outcome: r.row_count for r in counts if r.table_name == name}
            rejected = spark.read.parquet(f"{tmp_path}/quarantine/{name}.parquet")
            assert sum(by_outcome.values()) == table.count()
            assert spark.read.parquet(f"{tmp_path}/valid/{name}.parquet").count() == by_outcome.pop("valid")
            assert {r.outcome: r["count"] for r in rejected.groupBy("outcome").count().collect()} == by_outcome
