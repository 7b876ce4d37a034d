import os
import shutil
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, sf_dir
from fleetlens.operators.snapshot import latest_by_key
from fleetlens.plans.finance import settlement_recon
from fleetlens.plans.maintenance import fleet_health_rule, kir_certificate_status, vehicle_latest_snapshot
from fleetlens.plans.operations import trip_daily_demand
from fleetlens.plans.reference_sql import reference_sql
from fleetlens.schemas import MAINTENANCE
from fleetlens.sources.tables import load_table
from fleetlens.streaming import inspections, jobs


def split_files(table: str, parts: int, sort_by: str | None = None, reverse: bool = False) -> list[str]:
    """Cut a test table into ``parts`` Parquet files (arrival order = file order)."""
    t = pq.read_table(os.path.join(sf_dir("sf0.001"), f"{table}.parquet"))
    if sort_by:
        t = t.sort_by([(sort_by, "descending" if reverse else "ascending")])
    staging = tempfile.mkdtemp(prefix="fleetlens-stage-")
    n = t.num_rows
    paths = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        paths.append(path)
    return paths


def feed(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(target, os.path.basename(p)))


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fleetlens-stream-")


def test_trips_ingest_restart_equals_one_run(spark, scratch):
    files = split_files("trips", 4, "recorded_at")
    src = os.path.join(scratch, "in")
    feed(files[:2], src)
    job = jobs.TripsIngest(spark, os.path.join(scratch, "state"), with_daily=True)
    job.run(src, max_files_per_trigger=1)
    feed(files[2:], src)
    jobs.TripsIngest(spark, os.path.join(scratch, "state"), with_daily=True).run(src, max_files_per_trigger=1)
    again = jobs.TripsIngest(spark, os.path.join(scratch, "state"), with_daily=True)
    trips = load_table(spark, sf_dir("sf0.001"), "trips")
    valid = trips.filter(jobs._trips_valid(trips))
    want = latest_by_key(valid, "operational_id", ["recorded_at"])
    assert rows(again.trips(), ["operational_id", "recorded_at"]) == rows(want, ["operational_id", "recorded_at"])
    assert again.quarantine().count() == trips.count() - valid.count()
    cols = ["route_id", "route_name", "departure_slot", "date", "tickets_sold", "trip_count"]
    assert rows(again.daily(), cols) == rows(trip_daily_demand(again.trips()), cols)


def test_fleet_state_out_of_order_and_restart(spark, scratch):
    files = split_files("maintenance", 3, "date", reverse=True)  # newest records arrive first
    src = os.path.join(scratch, "in")
    feed(files[:1], src)
    jobs.FleetState(spark, os.path.join(scratch, "state")).run(src, max_files_per_trigger=1)
    feed(files[1:], src)
    job = jobs.FleetState(spark, os.path.join(scratch, "state"))
    job.run(src, max_files_per_trigger=1)
    m = load_table(spark, sf_dir("sf0.001"), "maintenance")
    snap = vehicle_latest_snapshot(m)
    cols = ["fleet_id", "date", "predicted_fleet_status"]
    assert rows(fleet_health_rule(job.latest()), cols) == rows(fleet_health_rule(snap), cols)
    alerts = kir_certificate_status(job.latest()).filter("alert_level != 'OK'")
    assert rows(alerts, ["fleet_id", "alert_level"]) == rows(
        kir_certificate_status(snap).filter("alert_level != 'OK'"), ["fleet_id", "alert_level"])


def test_finance_recon_counts_each_transaction_once(spark, scratch):
    files = split_files("finance", 2)
    src = os.path.join(scratch, "in")
    feed(files, src)
    # The same file delivered again under another name.
    shutil.copy(files[0], os.path.join(src, "again.parquet"))
    fin = load_table(spark, sf_dir("sf0.001"), "finance")
    want = settlement_recon(fin.dropDuplicates(["finance_id"]))
    os.makedirs(os.path.join(scratch, "tables"), exist_ok=True)
    os.symlink(src, os.path.join(scratch, "tables", "finance.parquet"))
    got = jobs.finance_stream_settlement_recon(spark, os.path.join(scratch, "tables"), os.path.join(scratch, "s"))
    cols = ["sales_channel", "settlement_status", "transaction_count", "net_revenue", "reconciliation_priority"]
    assert rows(got, cols) == rows(want, cols)


def test_finance_load_stores_each_id_once(spark, scratch):
    files = split_files("finance", 3)
    src = os.path.join(scratch, "in")
    feed(files[:2], src)
    jobs.FinanceLoad(spark, os.path.join(scratch, "state")).run(src, max_files_per_trigger=1)
    feed(files[2:], src)
    shutil.copy(files[1], os.path.join(src, "again.parquet"))
    job = jobs.FinanceLoad(spark, os.path.join(scratch, "state"))
    job.run(src, max_files_per_trigger=1)
    table = job.table()
    fin = load_table(spark, sf_dir("sf0.001"), "finance")
    from fleetlens.functions.columns import parse_day_text
    want = fin.filter(parse_day_text("date").isNotNull()).select("finance_id").distinct().count()
    assert table.count() == want == table.select("finance_id").distinct().count()


def test_merges_are_idempotent_and_match_the_stream(spark, scratch):
    got = jobs.trips_upsert_merge(spark, sf_dir("sf0.001"), os.path.join(scratch, "a"))
    trips = load_table(spark, sf_dir("sf0.001"), "trips")
    valid = trips.filter(jobs._trips_valid(trips))
    want = latest_by_key(valid, "operational_id", ["recorded_at"])
    assert rows(got, ["operational_id", "recorded_at"]) == rows(want, ["operational_id", "recorded_at"])
    m = load_table(spark, sf_dir("sf0.001"), "maintenance")
    table = jobs.KeyedLog(spark, os.path.join(scratch, "b"), m.schema, "fleet_id", ["date", "maintenance_id"])
    late = F.col("date") >= F.lit("2025-09-01").cast("timestamp")
    table.merge(m.filter(late), 2)
    table.merge(m.filter(~late | F.col("date").isNull()), 1)
    table.merge(m.filter(late), 2)
    cols = ["fleet_id", "maintenance_id", "date"]
    assert rows(table.read(), cols) == rows(vehicle_latest_snapshot(m), cols)


def test_merging_all_batches_at_once_equals_one_by_one(spark, scratch):
    m = load_table(spark, sf_dir("sf0.001"), "maintenance").filter("fleet_id is not null and date is not null")
    month = F.date_format("date", "yyyyMM").cast("long")
    together = jobs.KeyedLog(spark, os.path.join(scratch, "t"), m.schema, "fleet_id", ["date", "maintenance_id"])
    together.merge_batches(m.withColumn("_m", month), "_m")
    together.merge_batches(m.withColumn("_m", month).filter("_m = 202503"), "_m")  # a batch merged again
    one = jobs.KeyedLog(spark, os.path.join(scratch, "o"), m.schema, "fleet_id", ["date", "maintenance_id"])
    for r in m.select(month.alias("b")).distinct().collect():
        one.merge(m.filter(month == r.b), r.b)
    cols = ["fleet_id", "maintenance_id", "date"]
    assert rows(together.read(), cols) == rows(one.read(), cols) == rows(vehicle_latest_snapshot(m), cols)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 0)])
def test_merges_into_one_state_keep_all_rows(spark, scratch, order):
    """Odd and even ids arrive apart, in either order, and one of the two again."""
    whole = {"trips": "operational_id", "maintenance": "maintenance_id"}
    for half in (0, 1):
        for name, key in whole.items():
            load_table(spark, sf_dir("sf0.001"), name).filter(F.col(key) % 2 == half).write.parquet(f"{scratch}/{half}/{name}.parquet")
    for job, key in ((jobs.trips_upsert_merge, "operational_id"), (jobs.vehicle_snapshot_merge, "fleet_id")):
        want = job(spark, sf_dir("sf0.001"), f"{scratch}/{job.__name__}-whole")
        for half in order:
            got = job(spark, f"{scratch}/{half}", f"{scratch}/{job.__name__}", batch=f"half{half}")
        assert rows(got, [key, want.columns[1]]) == rows(want, [key, want.columns[1]])


@pytest.mark.parametrize("late_first", [False, True])
def test_missing_inspections_in_any_order_and_after_a_restart(spark, scratch, late_first):
    files, source = split_files("maintenance", 3, "date", reverse=late_first), os.path.join(scratch, "in")
    seen = []
    for arrived in (files[:1], files[1:2], files[:1], files[2:], []):
        feed(arrived, source)
        job = inspections.MissingInspections(spark, os.path.join(scratch, "state"))
        job.run(source)
        seen.append(job.alerts().count())
    assert_same_rows(job.alerts(), reference_sql("missing_inspection_stream"), sf_dir("sf0.001"))
    assert seen[0] > 0 and seen[-1] == seen[-2]


def test_missing_inspections_of_a_whole_table(spark):
    assert_same_rows(inspections.missing_inspection_stream(spark, sf_dir("odd")), reference_sql("missing_inspection_stream"), sf_dir("odd"))


def test_silent_bus_is_noticed_without_a_record_of_its_own(spark, scratch):
    # Made-up inspections: A goes silent; B's records move time on; a late record of A withdraws the alert.
    source, job = os.path.join(scratch, "in"), inspections.MissingInspections(spark, os.path.join(scratch, "state"))

    def arrive(*rows):
        at = [(bus, datetime(2025, month, day)) for bus, month, day in rows]
        frame = spark.createDataFrame(at, "fleet_id string, date timestamp")
        frame.select(*(F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in MAINTENANCE)).write.mode("append").parquet(source)
        job.run(source)
        return sorted((r.fleet_id, r.last_inspected_at.day, r.resumed_at and r.resumed_at.day) for r in job.alerts().collect())

    assert arrive(("A", 5, 1), ("B", 5, 1)) == []
    assert arrive(("B", 5, 15)) == []
    assert arrive((None, 5, 16)) == [("A", 1, None)]
    assert arrive(("B", 5, 29)) == [("A", 1, None)]
    assert arrive(("A", 5, 30)) == [("A", 1, 30)]
    assert arrive(("A", 5, 15)) == [("A", 15, 30)]
    assert arrive(("A", 5, 20)) == []
