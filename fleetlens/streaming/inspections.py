"""Alerts when a bus's inspection records stop arriving.

Two streams follow each other.  The first reduces what has arrived to the first and last inspection of each bus and day,
and stamps every row with the greatest inspection time seen so far.  That stamp is the second stream's clock: it never
runs back, so records that arrive late are not discarded, and it moves on with the records of any bus, so a bus that has
gone silent is noticed without a record of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_day
from fleetlens.operators import stretches
from fleetlens.operators.scaling import attach_statistics
from fleetlens.operators.snapshot import latest_by_key
from fleetlens.session import ship_by_value, work_dir
from fleetlens.streaming.jobs import run_stream
from fleetlens.streaming.sources import read_log, stream_table, table_source, write_batch

SILENT_DAYS = 14
_LIMIT = SILENT_DAYS * 86_400_000_000

_MOMENTS = "fleet_id string, first_at long, last_at long, clock timestamp, batch_id long"
_ALERTS = "fleet_id string, silent_from long, resumed long, withdrawn boolean"


class MissingInspections:
    """Silences of more than two weeks per bus, kept in ``state_dir``; running again goes on where it stopped."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state = spark, state_dir.rstrip("/")

    def _arrive(self, df: DataFrame, batch_id: int) -> None:
        moment = F.unix_micros("date")
        days = df.filter("date is not null").groupBy("fleet_id", utc_day("date")).agg(
            F.min(moment).alias("first_at"), F.max(moment).alias("last_at")
        ).select("fleet_id", "first_at", "last_at")
        earlier = read_log(self.spark, f"{self.state}/moments", _MOMENTS).filter(F.col("batch_id") < batch_id)
        clock = earlier.select("clock").unionByName(df.select(F.col("date").alias("clock"))).agg(F.max("clock").alias("clock"))
        write_batch(attach_statistics(days, clock), f"{self.state}/moments", batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        stream = stream_table(self.spark, source_path, "maintenance", max_files_per_trigger).select("fleet_id", "date")
        run_stream(stream.writeStream.foreachBatch(self._arrive), f"{self.state}/arrivals")
        ship_by_value(stretches)

        def body(key, frames, state):
            return stretches.silence_alerts(key, frames, state, _LIMIT)

        # There is something to watch even before the first file arrives.
        self.spark.createDataFrame([], _MOMENTS).drop("batch_id").write.mode("ignore").parquet(f"{self.state}/moments/batch_id=-1")
        # A row as old as the watermark would be dropped as late, so the stamp is set a millisecond ahead of it.
        moments = self.spark.readStream.schema(_MOMENTS).parquet(f"{self.state}/moments")
        ahead = moments.withColumn("ahead", F.col("clock") + F.expr("interval 1 millisecond"))
        alerts = ahead.withWatermark("ahead", "1 millisecond").groupBy("fleet_id").applyInPandasWithState(
            body, _ALERTS, "stretches array<long>, alerted boolean", "update", "EventTimeTimeout"
        )
        run_stream(
            alerts.writeStream.outputMode("update").foreachBatch(lambda df, batch: write_batch(df, f"{self.state}/alerts", batch)),
            f"{self.state}/watch",
        )

    def alerts(self) -> DataFrame:
        """All silences so far; one that has not ended has no ``resumed_at``."""
        log = read_log(self.spark, f"{self.state}/alerts", f"{_ALERTS}, batch_id long")
        clock = read_log(self.spark, f"{self.state}/moments", _MOMENTS).agg(F.max("clock").alias("_clock"))
        due = F.col("silent_from") + _LIMIT
        latest = latest_by_key(log, ["fleet_id", "silent_from"], ["batch_id"]).filter("not withdrawn")
        return attach_statistics(latest, clock).filter(due < F.unix_micros("_clock")).select(
            "fleet_id", F.timestamp_micros("silent_from").alias("last_inspected_at"), F.timestamp_micros(due).alias("alert_at"),
            F.timestamp_micros(F.when(F.col("resumed") > F.col("silent_from"), F.col("resumed"))).alias("resumed_at"),
        )


def missing_inspection_stream(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    job = MissingInspections(spark, state_dir or work_dir(spark, "missing_inspection_stream"))
    job.run(table_source(source, "maintenance"))
    return job.alerts()
