"""For timetable planning: delays at the terminal gate, and when a day's demand figures can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.snapshot import latest_by_key
from fleetlens.plans.operations import HIGH_DELAY_MINUTES
from fleetlens.sources.tables import load_table, load_tables

SETTLING_DAYS = (1, 7, 30)


def route_slot_delay_profile(trips: DataFrame, departures: DataFrame) -> DataFrame:
    """Delay distribution per route, slot and scheduled hour (UTC), from the gate's clock.

    Exact percentiles keep one counter per distinct delay in seconds, so a
    large group needs no more memory than its delays differ.
    """
    latest = latest_by_key(
        trips.select("operational_id", "recorded_at", "route_id", "departure_slot"), "operational_id", ["recorded_at"]
    )
    planned, actual = F.unix_micros("scheduled_departure"), F.unix_micros("actual_departure")
    gate = (
        departures.dropna(subset=["scheduled_departure", "actual_departure"])
        .dropDuplicates(["operational_id"])
        .select(
            "operational_id", ((actual - planned) / 60_000_000).alias("_delay"),
            F.pmod(F.floor(planned / 3_600_000_000), F.lit(24)).cast("bigint").alias("departure_hour"),
        )
    )
    keys = ["route_id", "departure_slot", "departure_hour"]
    return (
        gate.join(latest, "operational_id").dropna(subset=["route_id", "departure_slot"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("departure_count"),
            F.avg("_delay").alias("avg_delay_minutes"),
            F.percentile("_delay", F.array(F.lit(0.5), F.lit(0.9))).alias("_q"),
            F.max("_delay").alias("max_delay_minutes"),
            F.count_if(F.col("_delay") >= HIGH_DELAY_MINUTES).alias("high_delay_count"),
        )
        .select(
            *keys, "departure_count", "avg_delay_minutes", F.col("_q")[0].alias("median_delay_minutes"),
            F.col("_q")[1].alias("p90_delay_minutes"), "max_delay_minutes", "high_delay_count",
        )
    )


def daily_demand_as_reported(trips: DataFrame) -> DataFrame:
    """Each service day's tickets as known 1, 7 and 30 days later, and now.

    A version of a trip holds from its entry until the next one's, whatever day
    that one names.  Of versions entered at the same moment one holds.
    """
    versions = trips.select("operational_id", "recorded_at", "date", "tickets_sold").distinct()
    entered = Window.partitionBy("operational_id").orderBy("recorded_at", "date", "tickets_sold")
    held = versions.withColumn("_replaced", F.lead("recorded_at").over(entered)).filter("date is not null")
    final = F.col("_replaced").isNull()

    def tickets(known) -> F.Column:
        return F.coalesce(F.sum(F.when(known, F.col("tickets_sold"))), F.lit(0))

    def known_after(days: int) -> F.Column:
        moment = F.unix_date("date").cast("bigint") * 86_400_000_000 + (days + 1) * 86_400_000_000
        return (F.unix_micros("recorded_at") < moment) & (final | (F.unix_micros("_replaced") >= moment))

    return held.groupBy("date").agg(
        *[tickets(known_after(d)).alias(f"tickets_after_{d}") for d in SETTLING_DAYS],
        tickets(final).alias("tickets_final"),
        F.count_if(final).alias("final_trip_count"),
    )


def route_slot_delay_profile_job(spark: SparkSession, source: str) -> DataFrame:
    return route_slot_delay_profile(**load_tables(spark, source, ["trips", "departures"]))


def daily_demand_as_reported_job(spark: SparkSession, source: str) -> DataFrame:
    return daily_demand_as_reported(load_table(spark, source, "trips"))
