import datetime as dt

import pytest

from conftest import assert_same_rows, sf_dir
from fleetlens.plans import star_schema, stock, timetable, workshop
from fleetlens.plans.reference_sql import reference_sql
from fleetlens.sources.tables import load_table, load_tables

JOBS = {
    "fleet_status_history": workshop.fleet_status_history_job,
    "fleet_service_backlog": workshop.fleet_service_backlog_job,
    "fleet_rule_breakdown_check": workshop.fleet_rule_breakdown_check_job,
    "part_stock_trend": stock.part_stock_trend_job,
    "route_slot_delay_profile": timetable.route_slot_delay_profile_job,
    "daily_demand_as_reported": timetable.daily_demand_as_reported_job,
    "dashboard_star_schema": star_schema.dashboard_star_schema_job,
}


# Where versions of a trip are tied any of them may count, so the odd tables have no single right result.
ANY_TIED_TRIP = ("route_slot_delay_profile", "daily_demand_as_reported")


@pytest.mark.parametrize(
    "name, scale", [(n, s) for n in sorted(JOBS) for s in ("sf0.01", "odd") if s == "sf0.01" or n not in ANY_TIED_TRIP]
)
def test_matches_reference_sql(spark, name, scale):
    src = sf_dir(scale)
    assert_same_rows(JOBS[name](spark, src), reference_sql(name), src)


def test_demand_example(spark):
    # A made-up trip of 1 May, entered on 2 May and corrected on 6 May; the first entry is repeated.
    may = [dt.datetime(2025, 5, d, 12) for d in (2, 2, 6)]
    rows = [(1, at, dt.date(2025, 5, 1), n) for at, n in zip(may, (20, 20, 18))]
    trips = spark.createDataFrame(rows, "operational_id long, recorded_at timestamp, date date, tickets_sold long")
    assert [tuple(r) for r in timetable.daily_demand_as_reported(trips).collect()] == [(dt.date(2025, 5, 1), 20, 18, 18, 18, 1)]


def test_delay_percentiles_example(spark):
    # Three made-up departures 0, 10 and 20 minutes late.
    at = dt.datetime(2025, 5, 1, 7)
    trips = spark.createDataFrame([(i, at, "R", "Pagi") for i in range(3)], "operational_id long, recorded_at timestamp, route_id string, departure_slot string")
    gate = [(i, at, at + dt.timedelta(minutes=10 * i)) for i in (0, 1, 2, 2)]
    departures = spark.createDataFrame(gate, "operational_id long, scheduled_departure timestamp, actual_departure timestamp")
    row = timetable.route_slot_delay_profile(trips, departures).first()
    assert (row.departure_count, row.median_delay_minutes, row.p90_delay_minutes) == (3, 10.0, 18.0)


def test_stock_example(spark):
    # Made-up moves of one part.
    day = dt.datetime(2025, 3, 5, 9)
    rows = [(1, day, "P", " Opname", 50), (2, day, "P", "KELUAR", 14), (2, day, "P", "KELUAR", 14), (3, None, "P", "Masuk", 9)]
    moves = spark.createDataFrame(rows, "move_id long, moved_at timestamp, spare_part_id string, move_type string, quantity long")
    assert [tuple(r) for r in stock.part_stock_trend(moves).collect()] == [("P", dt.date(2025, 3, 3), 36, 14, 0.5, 72.0)]


def test_facts_keep_every_row_with_one_name_per_route(spark, tmp_path):
    tables = load_tables(spark, sf_dir("odd"))
    for _ in range(2):  # a second run replaces the first one's tables
        star_schema.write_star_schema(tables, str(tmp_path))
        for name, table in tables.items():
            facts = spark.read.parquet(f"{tmp_path}/fact_{name}.parquet")
            assert facts.count() == table.count() and dict(facts.dtypes)["date"] == "date"
    trips = spark.read.parquet(f"{tmp_path}/fact_trips.parquet").where("route_id is not null")
    assert trips.select("route_id", "route_name").distinct().groupBy("route_id").count().where("count > 1").isEmpty()
