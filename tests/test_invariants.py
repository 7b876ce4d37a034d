import pytest
from pyspark.sql import functions as F

from conftest import normalize, sf_dir
from fleetlens.plans import finance, maintenance, network, operations
from fleetlens.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

RULE_REPORTS = {
    "settlement_recon": lambda t: finance.settlement_recon(t["finance"]),
    "route_profitability": lambda t: finance.route_profitability(t["finance"]),
    "budget_anomalies_rule": lambda t: finance.budget_anomalies_rule(t["finance"]),
    "service_priority": lambda t: maintenance.service_priority(maintenance.vehicle_latest_snapshot(t["maintenance"])),
    "sparepart_kir_alerts": lambda t: maintenance.sparepart_kir_alerts(
        maintenance.spare_part_stock_status(t["maintenance"]),
        maintenance.kir_certificate_status(maintenance.vehicle_latest_snapshot(t["maintenance"]))),
    "forecast_demand_rule": lambda t: operations.forecast_demand_rule(t["trips"]),
    "feedback_clusters_rule": lambda t: operations.feedback_clusters_rule(t["trips"]),
    "daily_network_summary": lambda t: network.daily_network_summary(t["trips"], t["finance"]),
}


@pytest.mark.parametrize("name", sorted(RULE_REPORTS))
def test_rule_plans_stay_in_the_jvm(spark, name):
    tables = load_tables(spark, sf_dir("sf0.001"))
    plan = RULE_REPORTS[name](tables)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["settlement_recon", "service_priority", "forecast_demand_rule",
                                  "feedback_clusters_rule"])
def test_results_do_not_depend_on_partitioning(spark, name):
    tables = load_tables(spark, sf_dir("sf0.001"))
    shuffled = {k: v.repartition(7, F.rand(3)) for k, v in tables.items()}
    a = normalize(tuple(r) for r in RULE_REPORTS[name](tables).collect())
    b = normalize(tuple(r) for r in RULE_REPORTS[name](shuffled).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (abs(u - v) <= 1e-9 * max(1.0, abs(u))) if isinstance(u, float) else u == v


def test_family_totals_agree(spark):
    fin = load_tables(spark, sf_dir("sf0.01"), ["finance"])["finance"]
    clean = fin.filter("sales_channel is not null and settlement_status is not null and route_id is not null "
                       "and route_name is not null and budget_category is not null and budget_status is not null")
    recon = finance.settlement_recon(clean).agg(F.sum("transaction_count")).collect()[0][0]
    profit = finance.route_profitability(clean).agg(F.sum("trip_count")).collect()[0][0]
    budget = finance.budget_anomalies_rule(clean).agg(F.sum("record_count")).collect()[0][0]
    assert recon == profit == budget == clean.count()
