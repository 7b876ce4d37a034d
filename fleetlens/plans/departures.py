"""What the terminal gate's log says about turnaround times and about buses that should not have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_day
from fleetlens.operators.snapshot import latest_by_key
from fleetlens.plans.maintenance import UNFIT
from fleetlens.plans.operations import HIGH_DELAY_MINUTES
from fleetlens.plans.workshop import inspections
from fleetlens.sources.tables import load_tables

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 86_400_000_000


def bus_departures(trips: DataFrame, departures: DataFrame) -> DataFrame:
    """Each departure once, with the bus and route of its trip's latest version; those without a bus are left out."""
    latest = latest_by_key(trips.select("operational_id", "recorded_at", "fleet_id", "route_id"), "operational_id", ["recorded_at"])
    return departures.dropDuplicates(["operational_id"]).join(
        latest.filter("fleet_id is not null").drop("recorded_at"), "operational_id"
    )


def delay_knock_on(trips: DataFrame, departures: DataFrame) -> DataFrame:
    """Per route: late departures, and those among them that followed a late departure of the same bus within a day.

    Each departure is looked at among its bus's departures of the same and the day before.  If the one before it is not
    there, it was more than a day earlier; so a bus with very many departures is spread over tasks by day.
    """
    planned, actual = F.unix_micros("scheduled_departure"), F.unix_micros("actual_departure")
    timed = bus_departures(trips, departures.dropna(subset=["scheduled_departure", "actual_departure"])).select(
        "operational_id", "fleet_id", "route_id", planned.alias("_at"), ((actual - planned) / _MICROS_PER_MINUTE).alias("_delay"),
        F.floor(planned / _MICROS_PER_DAY).alias("_day"),
    )
    seen_from = timed.withColumn("_seen_from", F.explode(F.array("_day", F.col("_day") + 1)))
    in_order = Window.partitionBy("fleet_id", "_seen_from").orderBy("_at", "operational_id")
    before = F.lag(F.struct("_at", "_delay")).over(in_order)
    ordered = seen_from.withColumn("_before", before).filter(F.col("_seen_from") == F.col("_day"))
    late = F.col("_delay") >= HIGH_DELAY_MINUTES
    knocked = late & (F.col("_before._delay") >= HIGH_DELAY_MINUTES) & (F.col("_at") - F.col("_before._at") <= _MICROS_PER_DAY)
    return ordered.filter("route_id is not null").groupBy("route_id").agg(
        F.count("*").alias("departure_count"),
        F.count_if(late).alias("late_count"),
        F.count_if(knocked).alias("knock_on_count"),
        F.coalesce(F.sum(F.when(knocked, F.least("_delay", "_before._delay"))), F.lit(0.0)).alias("knock_on_minutes"),
    )


def departures_while_unfit(trips: DataFrame, departures: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per bus and month: departures without an inspection before them, or after one that should have stopped them.

    The last inspection before a departure is looked for within the month first and then among the months' last ones, so
    that a bus with very many records is spread over tasks.
    """
    left = F.coalesce("actual_departure", "scheduled_departure")
    moved = bus_departures(trips, departures).select("fleet_id", left.alias("_at")).filter("_at is not null")
    checked = inspections(maintenance).select(
        "fleet_id", F.col("date").alias("_at"), F.struct(
            F.col("date").alias("at"), (F.col("predicted_fleet_status") == UNFIT).alias("unfit"),
            F.date_add(utc_day("date"), F.col("days_to_kir_expiry").cast("int")).alias("expires"),
        ).alias("_check"),
    )
    events = moved.withColumn("_moved", F.lit(True)).unionByName(checked, allowMissingColumns=True).withColumn(
        "month", F.trunc(utc_day("_at"), "month")
    )
    months = events.groupBy("fleet_id", "month").agg(F.max("_check").alias("_last"))
    earlier = Window.partitionBy("fleet_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("fleet_id", "month", F.max("_last").over(earlier).alias("_earlier"))
    so_far = Window.partitionBy("fleet_id", "month").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce("_in_month", "_earlier")
    return (
        events.withColumn("_in_month", F.max("_check").over(so_far)).filter("_moved").join(months, ["fleet_id", "month"])
        .withColumn("_last", last)
        .groupBy("fleet_id", "month")
        .agg(
            F.count("*").alias("departure_count"),
            F.count_if(F.col("_last").isNull()).alias("uninspected_count"),
            F.count_if("_last.unfit").alias("unfit_count"),
            F.count_if(F.col("_last.expires") <= utc_day("_at")).alias("expired_count"),
        )
    )


def delay_knock_on_job(spark: SparkSession, source: str) -> DataFrame:
    return delay_knock_on(**load_tables(spark, source, ["trips", "departures"]))


def departures_while_unfit_job(spark: SparkSession, source: str) -> DataFrame:
    return departures_while_unfit(**load_tables(spark, source, ["trips", "departures", "maintenance"]))
