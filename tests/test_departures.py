"""Knock-on delays and departures of unfit buses: against SQL and by hand."""

import datetime as dt

import pytest

from conftest import assert_same_rows, sf_dir
from fleetlens.plans import departures
from fleetlens.plans.reference_sql import reference_sql

JOBS = {"delay_knock_on": departures.delay_knock_on_job, "departures_while_unfit": departures.departures_while_unfit_job}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name):
    assert_same_rows(JOBS[name](spark, sf_dir("sf0.01")), reference_sql(name), sf_dir("sf0.01"))


def tables(spark, rows):
    """Made-up departures (bus, route, planned, minutes late), each recorded twice."""
    trips = [(i, planned, bus, route) for i, (bus, route, planned, _) in enumerate(rows)]
    gate = [(i, planned, late if late is None else planned + dt.timedelta(minutes=late)) for i, (_, _, planned, late) in enumerate(rows)]
    return (
        spark.createDataFrame(trips * 2, "operational_id long, recorded_at timestamp, fleet_id string, route_id string"),
        spark.createDataFrame(gate * 2, "operational_id long, scheduled_departure timestamp, actual_departure timestamp"),
    )


def test_knock_on_example(spark):
    at = lambda day, hour: dt.datetime(2025, 5, day, hour)
    found = departures.delay_knock_on(*tables(spark, [
        ("B", "R", at(1, 6), 40), ("B", "R", at(1, 11), 35), ("B", None, at(2, 11), 90), ("B", "S", at(3, 10), 50), ("B", "S", at(4, 11), 50),
        ("B", "S", at(4, 12), None), (None, "S", at(4, 12), 50),
    ])).collect()
    assert {r.route_id: tuple(r)[1:] for r in found} == {"R": (2, 2, 1, 35.0), "S": (2, 2, 1, 50.0)}


def test_unfit_example(spark):
    # A certificate with five days left on 1 May has expired on 6 May; the bus was never inspected before 1 May.
    at = lambda month, day: dt.datetime(2025, month, day, 8)
    trips, gate = tables(spark, [("B", "R", at(4, 30), 0), ("B", "R", at(5, 1), 0), ("B", "R", at(5, 5), None), ("B", "R", at(5, 6), 0), ("B", "R", at(7, 1), 0)])
    columns = "fleet_id string, date timestamp, health_score double, risk_score long, inspection_result string, days_to_service long, days_to_kir_expiry long"
    checks = spark.createDataFrame([("B", at(5, 1), 90.0, 0, "Lulus", 90, 5), ("B", at(6, 1), 10.0, 0, "Lulus", 90, None)] * 2, columns)
    found = {r.month.month: tuple(r)[2:] for r in departures.departures_while_unfit(trips, gate, checks).collect()}
    assert found == {4: (1, 1, 0, 0), 5: (3, 0, 0, 1), 7: (1, 0, 1, 0)}
