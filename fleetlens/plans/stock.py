"""Spare parts: stock over time and expected use, from the ledger of their movements, and parts needed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import label_key, utc_day
from fleetlens.operators.itemsets import association_rules
from fleetlens.operators.scaling import attach_statistics
from fleetlens.operators.timeseries import fill_days_with_zero
from fleetlens.sources.tables import load_table

RECEIVED, USED, COUNTED = "masuk", "keluar", "opname"
USAGE_WEEKS = 4
ROLLING_DAYS = 7
SMOOTHING = 0.1
VISITS_PER_FREQUENT_SET = 1_000


def booked_moves(moves: DataFrame) -> DataFrame:
    """Complete moves of known types, each counted once, with the day and the type as ``_kind``."""
    valid = moves.dropna().withColumn("_kind", label_key("move_type")).filter(F.col("_kind").isin(RECEIVED, USED, COUNTED))
    return valid.dropDuplicates(["move_id"]).withColumn("_day", utc_day("moved_at"))


def part_stock_trend(moves: DataFrame) -> DataFrame:
    """Per part and week: closing stock, pieces used, and days of cover at the usage of four weeks.

    Each week is first reduced to its last stock-take and the net movement
    after it, which aggregates before the shuffle.  Only these weekly rows are
    put in order per part.
    """
    booked = booked_moves(moves).select(
        "spare_part_id", F.trunc("_day", "week").alias("week_start"), "_kind", "quantity",
        F.struct("moved_at", "move_id").alias("_order"),
    )
    keys = ["spare_part_id", "week_start"]
    counts = booked.filter(F.col("_kind") == COUNTED).groupBy(*keys).agg(
        F.max("_order").alias("_counted_at"), F.max_by("quantity", "_order").alias("_counted")
    )
    change = F.when(F.col("_kind") == RECEIVED, F.col("quantity")).when(F.col("_kind") == USED, -F.col("quantity"))
    applies = F.col("_counted_at").isNull() | (F.col("_order") > F.col("_counted_at"))
    weekly = booked.join(counts, keys, "left").groupBy(*keys).agg(
        F.first("_counted").alias("_counted"),
        F.sum(F.when(applies, change)).alias("_change"),
        F.sum(F.when(F.col("_kind") == USED, F.col("quantity"))).alias("_used"),
    )

    first = weekly.groupBy("spare_part_id").agg(F.min("week_start").alias("_first"))
    last = weekly.agg(F.max("week_start").alias("_last"))
    every_week = F.explode(F.sequence("_first", "_last", F.expr("interval 7 days"))).alias("week_start")
    dense = attach_statistics(first, last).select("spare_part_id", every_week).join(weekly, keys, "left")

    by_week = Window.partitionBy("spare_part_id").orderBy("week_start")
    since_count = Window.partitionBy("spare_part_id", "_take").orderBy("week_start")
    recent = by_week.rowsBetween(1 - USAGE_WEEKS, Window.currentRow)
    used = F.coalesce("_used", F.lit(0))
    stock = F.coalesce(F.first("_counted").over(since_count), F.lit(0)) + F.sum(
        F.coalesce("_change", F.lit(0))
    ).over(since_count)
    return (
        dense.withColumn("_take", F.count("_counted").over(by_week))
        .withColumn("daily_usage", F.sum(used).over(recent) / (7 * USAGE_WEEKS))
        .select(*keys, stock.alias("stock_level"), used.alias("used_qty"), "daily_usage")
        .withColumn(
            "days_of_cover",
            F.when(F.col("daily_usage") > 0, F.greatest("stock_level", F.lit(0)) / F.col("daily_usage")),
        )
    )


def part_demand_forecast(moves: DataFrame) -> DataFrame:
    """Expected daily use per part, with its past error beside that of a rolling mean.

    How much is used at a time and how many days lie between uses are smoothed apart, so that a part used every few
    weeks is not forecast as zero for most of the time.  Both change only on days with demand; until the next one the
    forecast stays the same, so its squared errors are summed for the days between at once.
    """
    used = F.coalesce(F.sum(F.when(F.col("_kind") == USED, F.col("quantity"))), F.lit(0))
    daily = booked_moves(moves).groupBy("spare_part_id", "_day").agg(F.greatest(used, F.lit(0)).cast("double").alias("demand"))
    daily = attach_statistics(daily, daily.agg(F.max("_day").alias("_end")))

    # State after each day with demand: smoothed size and interval, that day, summed squared errors so far.
    day, demand = lambda x: x["_day"], lambda x: x["demand"]
    state = lambda size, interval, last, errors: F.struct(
        size.cast("double").alias("size"), interval.cast("double").alias("interval"), last.alias("last"), errors.cast("double").alias("errors")
    )

    def step(s, x):
        since, forecast = F.datediff(day(x), s["last"]), s["size"] / s["interval"]
        return state(
            s["size"] + SMOOTHING * (demand(x) - s["size"]), s["interval"] + SMOOTHING * (since - s["interval"]), day(x),
            s["errors"] + (since - 1) * forecast**2 + (demand(x) - forecast) ** 2,
        )

    days = F.array_sort(F.collect_list(F.when(F.col("demand") > 0, F.struct("_day", "demand"))))
    first = F.get("_days", F.lit(0))
    start = state(demand(first), F.greatest(F.datediff(day(first), "_first"), F.lit(1)), day(first), F.lit(0.0))
    smoothed = (
        daily.groupBy("spare_part_id").agg(F.min("_day").alias("_first"), F.first("_end").alias("_end"), days.alias("_days"))
        .withColumn("_s", F.aggregate(F.slice("_days", 2, F.greatest(F.size("_days"), F.lit(1))), start, step))
        .withColumn("demand_days", F.size("_days").cast("bigint"))
        .withColumn("demand_size", F.when(F.col("demand_days") > 0, F.col("_s.size")))
        .withColumn("demand_interval", F.when(F.col("demand_days") > 0, F.col("_s.interval")))
        .withColumn("daily_forecast", F.coalesce(F.col("demand_size") / F.col("demand_interval"), F.lit(0.0)))
        .withColumn("_since", day(first))
    )
    judged = F.datediff("_end", "_since")
    errors = F.col("_s.errors") + F.datediff("_end", "_s.last") * F.col("daily_forecast") ** 2

    before = Window.partitionBy("spare_part_id").orderBy("_day").rowsBetween(-ROLLING_DAYS, -1)
    used_before = F.sum(F.when(F.col("demand") > 0, 1)).over(before.rowsBetween(Window.unboundedPreceding, -1))
    rolling = (
        fill_days_with_zero(daily, ["spare_part_id"], "_day", "demand", "_end")
        .select("spare_part_id", "demand", F.avg("demand").over(before).alias("_mean"), used_before.alias("_used_before"))
        .filter("_used_before > 0")
        .groupBy("spare_part_id").agg(F.sqrt(F.avg((F.col("demand") - F.col("_mean")) ** 2)).alias("rolling_rmse"))
    )
    return smoothed.join(rolling, "spare_part_id", "left").select(
        "spare_part_id", "demand_days", "demand_size", "demand_interval", "daily_forecast",
        F.when(judged > 0, F.sqrt(errors / judged)).alias("rmse"), "rolling_rmse",
    )


def parts_used_together(maintenance: DataFrame) -> DataFrame:
    """Which parts buses tend to need on the same day as others, in sets of any size."""
    visits = (
        maintenance.filter("fleet_id is not null and date is not null and spare_part_id is not null")
        .groupBy("fleet_id", utc_day("date").alias("_day"))
        .agg(F.collect_set("spare_part_id").alias("parts"))
    )
    rules = association_rules(visits, "parts", one_in=VISITS_PER_FREQUENT_SET)
    return rules.withColumn("antecedent", F.array_join("antecedent", ", ")).withColumnRenamed("basket_count", "visit_count")


def part_stock_trend_job(spark: SparkSession, source: str) -> DataFrame:
    return part_stock_trend(load_table(spark, source, "part_moves"))


def parts_used_together_job(spark: SparkSession, source: str) -> DataFrame:
    return parts_used_together(load_table(spark, source, "maintenance"))


def part_demand_forecast_job(spark: SparkSession, source: str) -> DataFrame:
    return part_demand_forecast(load_table(spark, source, "part_moves"))
