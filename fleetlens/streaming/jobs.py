"""Streaming jobs: trips ingest and daily demand, finance reconciliation and load,
per-bus fleet state and certificate alerts, and keyed batch merges.

Every job takes the input folder and a state folder.  Running it again with
the same state folder resumes from the checkpoint; the final result depends
only on the rows read, not on how they were cut into micro-batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import band
from fleetlens.operators.snapshot import latest_by_key
from fleetlens.plans.finance import PRIORITY_EDGES, PRIORITY_LABELS
from fleetlens.plans.maintenance import fleet_health_rule, kir_certificate_status
from fleetlens.plans.operations import trip_daily_demand
from fleetlens.schemas import FINANCE, MAINTENANCE, TRIPS
from fleetlens.session import work_dir
from fleetlens.sources.tables import day_column
from fleetlens.streaming.sources import KeyedLog, read_log, stream_table, table_source, with_batch_id, write_batch

TRIP_KEYS = ("date", "route_id", "departure_slot", "fleet_id")
DAILY_KEYS = ("route_id", "route_name", "departure_slot", "date")
DEMAND_COLUMNS = (
    "operational_id", "recorded_at", *DAILY_KEYS, "tickets_sold", "occupancy_rate", "current_frequency",
    "recommended_frequency",
)


def run_stream(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q


def _trips_valid(df: DataFrame):
    ok = F.lit(True)
    for c in TRIP_KEYS:
        ok = ok & F.col(c).isNotNull()
    return ok


# ---- trips ---------------------------------------------------------------------------------


class TripsIngest:
    """Clean trips table fed by a stream: quarantine, repeats dropped, corrections win.

    With ``with_daily=True`` each batch also refreshes the daily route-slot
    demand of every day it touches: days of the incoming rows and days of the
    row versions they replace.
    """

    def __init__(self, spark: SparkSession, state_dir: str, with_daily: bool = False):
        self.spark, self.state = spark, state_dir.rstrip("/")
        self.table = KeyedLog(spark, f"{self.state}/trips", TRIPS, "operational_id", ["recorded_at"])
        self.with_daily = with_daily

    def _batch(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df.filter(~_trips_valid(df)), f"{self.state}/quarantine", batch_id)
        valid = df.filter(_trips_valid(df))
        if self.with_daily:
            self._refresh_days(valid, batch_id)
        self.table.merge(valid, batch_id)

    def _refresh_days(self, valid: DataFrame, batch_id: int) -> None:
        """Write the demand of the days that this batch touches.

        Of the earlier versions only those of trips in the batch, or of trips that were ever on one of its days,
        take part, with the columns of the roll-up.
        """
        def latest(versions: DataFrame) -> DataFrame:
            return latest_by_key(versions, "operational_id", ["recorded_at"])

        log = read_log(self.spark, f"{self.state}/trips/log", with_batch_id(TRIPS))
        before = log.filter(F.col("batch_id") < batch_id).select(*DEMAND_COLUMNS)
        incoming = latest(valid.select(*DEMAND_COLUMNS))
        replaced = latest(before.join(incoming.select("operational_id"), "operational_id", "left_semi"))
        touched = incoming.select(*DAILY_KEYS).unionByName(replaced.select(*DAILY_KEYS)).distinct()
        days = touched.select("date").distinct()
        ids = before.join(days, "date", "left_semi").select("operational_id").distinct()
        current = latest(before.join(ids, "operational_id", "left_semi").unionByName(incoming))
        fresh = trip_daily_demand(current.join(days, "date", "left_semi")).join(touched, list(DAILY_KEYS), "right")
        # A touched day that lost all its trips is written with zero trips.
        write_batch(fresh.withColumn("_batch", F.lit(batch_id)), f"{self.state}/daily", batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        stream = stream_table(self.spark, source_path, "trips", max_files_per_trigger)
        run_stream(stream.writeStream.foreachBatch(self._batch), f"{self.state}/checkpoint")

    def trips(self) -> DataFrame:
        return self.table.read()

    def quarantine(self) -> DataFrame:
        return read_log(self.spark, f"{self.state}/quarantine", TRIPS)

    def daily(self) -> DataFrame:
        schema = T.StructType(
            [T.StructField(c, T.StringType()) for c in DAILY_KEYS[:3]]
            + [T.StructField("date", T.DateType()), T.StructField("tickets_sold", T.LongType()),
               T.StructField("trip_count", T.LongType()), T.StructField("avg_occupancy_rate", T.DoubleType()),
               T.StructField("avg_current_frequency", T.DoubleType()),
               T.StructField("avg_recommended_frequency", T.DoubleType()), T.StructField("_batch", T.LongType())]
        )
        log = read_log(self.spark, f"{self.state}/daily", schema)
        latest = latest_by_key(log, list(DAILY_KEYS), ["_batch"])
        return latest.filter(F.col("trip_count").isNotNull()).select(*schema.fieldNames()[:-1])


def trips_stream_ingest(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    job = TripsIngest(spark, state_dir or work_dir(spark, "trips_stream_ingest"))
    job.run(table_source(source, "trips"))
    return job.trips()


def trips_stream_daily_demand(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    job = TripsIngest(spark, state_dir or work_dir(spark, "trips_stream_daily_demand"), with_daily=True)
    job.run(table_source(source, "trips"))
    return job.daily()


def backfill_by_month(rows: DataFrame, month_of, table: KeyedLog, batch: str | None) -> None:
    """Merge ``rows`` into ``table``, cut into parts by calendar month of ``month_of``.

    All parts are merged in one job, which leaves the same table as merging
    them one after another, in any order.  ``batch`` names these rows: merged
    again under the same name they replace themselves.  Without a name they
    are added beside all earlier ones.
    """
    name = F.concat_ws("-", F.lit(batch or uuid.uuid4().hex), F.date_format(month_of, "yyyyMM"))
    table.merge_batches(rows.withColumn("_part", name), "_part")


def trips_upsert_merge(
    spark: SparkSession, source: str, state_dir: str | None = None, batch: str | None = None
) -> DataFrame:
    """Merge trips into the table of ``state_dir``, keyed by operational_id; ``batch`` names what is merged."""
    from fleetlens.sources.tables import load_table

    state = (state_dir or work_dir(spark, "trips_upsert_merge")).rstrip("/")
    trips = load_table(spark, source, "trips")
    table = KeyedLog(spark, state, TRIPS, "operational_id", ["recorded_at"])
    backfill_by_month(trips.filter(_trips_valid(trips)), F.col("recorded_at"), table, batch)
    return table.write_snapshot().select(
        "operational_id", "date", "route_id", "route_name", "departure_slot", "fleet_id", "tickets_sold",
        "delay_minutes", "recorded_at",
    )


# ---- maintenance ---------------------------------------------------------------------------


class FleetState:
    """Latest record per bus kept in the stream's state store (one row per bus)."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state = spark, state_dir.rstrip("/")

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        m = stream_table(self.spark, source_path, "maintenance", max_files_per_trigger)
        latest = (
            m.filter(F.col("fleet_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("fleet_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in m.columns]), F.struct("date", "maintenance_id")).alias("r"))
            .select("r.*")
        )

        def sink(df: DataFrame, batch_id: int) -> None:
            write_batch(df, f"{self.state}/latest", batch_id)

        run_stream(latest.writeStream.outputMode("update").foreachBatch(sink), f"{self.state}/checkpoint")

    def latest(self) -> DataFrame:
        log = read_log(self.spark, f"{self.state}/latest", MAINTENANCE)
        return latest_by_key(log.select(*MAINTENANCE.fieldNames()), "fleet_id", ["date", "maintenance_id"])


def maintenance_stream_fleet_state(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    job = FleetState(spark, state_dir or work_dir(spark, "maintenance_stream_fleet_state"))
    job.run(table_source(source, "maintenance"))
    return fleet_health_rule(job.latest())


def kir_alert_stream(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    job = FleetState(spark, state_dir or work_dir(spark, "kir_alert_stream"))
    job.run(table_source(source, "maintenance"))
    return kir_certificate_status(job.latest()).filter(F.col("alert_level") != "OK")


def vehicle_snapshot_merge(
    spark: SparkSession, source: str, state_dir: str | None = None, batch: str | None = None
) -> DataFrame:
    """Merge maintenance into the per-bus latest-record table of ``state_dir``; ``batch`` names what is merged."""
    from fleetlens.sources.tables import load_table

    state = (state_dir or work_dir(spark, "vehicle_snapshot_merge")).rstrip("/")
    m = load_table(spark, source, "maintenance").filter(F.col("fleet_id").isNotNull() & F.col("date").isNotNull())
    table = KeyedLog(spark, state, MAINTENANCE, "fleet_id", ["date", "maintenance_id"])
    backfill_by_month(m, F.col("date"), table, batch)
    return table.write_snapshot().select(
        "fleet_id", "maintenance_id", "date", "health_score", "risk_score", "days_to_service",
        "days_to_kir_expiry", "kir_status",
    )


# ---- finance -------------------------------------------------------------------------------


def finance_stream_settlement_recon(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Settlement reconciliation over a finance stream, each finance_id counted once.

    ``dropDuplicates`` keeps the ids seen so far in the checkpointed state
    store, so re-read files and restarts never count a transaction twice; the
    aggregate over channels and statuses is rewritten whole each batch (it has
    one row per channel and status).
    """
    state = (state_dir or work_dir(spark, "finance_stream_settlement_recon")).rstrip("/")
    fin = stream_table(spark, table_source(source, "finance"), "finance")
    diff = F.abs(F.col("settlement_diff"))
    agg = (
        fin.dropDuplicates(["finance_id"])
        .filter(F.col("sales_channel").isNotNull() & F.col("settlement_status").isNotNull())
        .groupBy("sales_channel", "settlement_status")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("tickets_sold").alias("tickets_sold"),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("settlement_amount").alias("settlement_amount"),
            F.sum("settlement_diff").alias("total_settlement_diff"),
            F.avg(diff).alias("avg_abs_settlement_diff"),
            F.max(diff).alias("max_abs_settlement_diff"),
        )
    )

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{state}/result")

    run_stream(agg.writeStream.outputMode("complete").foreachBatch(sink), f"{state}/checkpoint")
    out = spark.read.parquet(f"{state}/result")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
            for c in ("tickets_sold", "net_revenue", "settlement_amount", "total_settlement_diff")}
    return out.withColumns(zero).withColumn(
        "reconciliation_priority", band("avg_abs_settlement_diff", PRIORITY_EDGES, PRIORITY_LABELS)
    )


FINANCE_LOAD_COLUMNS = (
    "finance_id", "day", "route_id", "sales_channel", "net_revenue", "settlement_diff", "settlement_status",
    "budget_category", "budget_amount", "actual_amount",
)


class FinanceLoad:
    """Incremental, restartable load of finance files: one stored row per finance_id.

    Each batch stores only ids that no earlier batch stored (an anti join on
    the id column of earlier batches), so a file read twice adds nothing and a
    replayed batch rewrites exactly its own rows.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state = spark, state_dir.rstrip("/")
        self.schema = T.StructType([*FINANCE.fields, T.StructField("day", T.DateType())])

    def _batch(self, df: DataFrame, batch_id: int) -> None:
        dated = df.withColumn("day", day_column("finance"))
        write_batch(dated.filter(F.col("day").isNull()), f"{self.state}/quarantine", batch_id)
        fresh = dated.filter(F.col("day").isNotNull()).dropDuplicates(["finance_id"])
        stored = read_log(self.spark, f"{self.state}/table", with_batch_id(self.schema))
        earlier = stored.filter(F.col("batch_id") < batch_id).select("finance_id")
        write_batch(fresh.join(earlier, "finance_id", "left_anti"), f"{self.state}/table", batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        stream = stream_table(self.spark, source_path, "finance", max_files_per_trigger)
        run_stream(stream.writeStream.foreachBatch(self._batch), f"{self.state}/checkpoint")

    def table(self) -> DataFrame:
        return read_log(self.spark, f"{self.state}/table", self.schema).select(*FINANCE_LOAD_COLUMNS)


def finance_incremental_load(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    job = FinanceLoad(spark, state_dir or work_dir(spark, "finance_incremental_load"))
    job.run(table_source(source, "finance"))
    return job.table()
