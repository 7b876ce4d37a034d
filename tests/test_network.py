import pytest

from conftest import assert_same_rows, sf_dir
from fleetlens.plans import network as nw
from fleetlens.plans.reference_sql import reference_sql

JOBS = {
    "route_demand_vs_finance": nw.route_demand_vs_finance_job,
    "vehicle_delay_vs_health": nw.vehicle_delay_vs_health_job,
    "route_service_scorecard": nw.route_service_scorecard_job,
    "daily_network_summary": nw.daily_network_summary_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    src = sf_dir(scale)
    assert_same_rows(JOBS[name](spark, src), reference_sql(name), src)
