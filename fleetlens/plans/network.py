"""Reports that put operations beside finance or maintenance.

Every join here is between two aggregates (per route, per bus or per day),
never between fact tables: each side is reduced with a partial/final
aggregate first, so the join input is bounded by the number of routes, buses
or days, and adaptive execution can broadcast whichever side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import finite_or_null, lower_is_not, parse_day_text, sum_or_zero
from fleetlens.plans.finance import profitability_status
from fleetlens.plans.maintenance import HEALTH_INPUTS, fleet_health_rule, vehicle_latest_snapshot
from fleetlens.plans.operations import high_delay
from fleetlens.sources.tables import load_tables


def route_demand_vs_finance(trips: DataFrame, finance: DataFrame) -> DataFrame:
    ops = (
        trips.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("trip_rows"), sum_or_zero("tickets_sold").alias("trip_tickets"))
    )
    fin = (
        finance.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("finance_rows"),
            sum_or_zero("tickets_sold").alias("finance_tickets"),
            sum_or_zero("net_revenue").alias("net_revenue"),
            sum_or_zero("net_profit").alias("net_profit"),
        )
    )
    both = ops.join(fin, "route_id", "full")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
            for c in ("trip_rows", "trip_tickets", "finance_rows", "finance_tickets", "net_revenue", "net_profit")}
    out = both.withColumns(zero)
    return out.select(
        "route_id", "trip_rows", "trip_tickets", "finance_rows", "finance_tickets", "net_revenue", "net_profit",
        F.when(F.col("finance_tickets") != 0, F.col("net_revenue") / F.col("finance_tickets")).alias("revenue_per_ticket"),
        (F.col("finance_tickets") - F.col("trip_tickets")).alias("ticket_gap"),
    )


def vehicle_delay_vs_health(trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    delays = (
        trips.filter(F.col("fleet_id").isNotNull())
        .groupBy("fleet_id")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("delay_minutes").alias("avg_delay_minutes"),
            F.count_if(high_delay()).alias("high_delay_count"),
        )
    )
    health = fleet_health_rule(vehicle_latest_snapshot(maintenance, HEALTH_INPUTS)).select(
        "fleet_id", "health_score", "risk_score", "predicted_fleet_status"
    )
    return delays.join(health, "fleet_id", "left")


def route_service_scorecard(trips: DataFrame, finance: DataFrame) -> DataFrame:
    ops = (
        trips.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_if(high_delay()).alias("high_delay_count"),
            F.avg("passenger_rating").alias("avg_passenger_rating"),
        )
    )
    fin = (
        finance.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            sum_or_zero("net_profit").alias("net_profit"),
            F.avg(finite_or_null("profit_margin")).alias("avg_profit_margin"),
            F.lit(True).alias("_has_finance"),
        )
    )
    out = ops.join(fin, "route_id", "left")
    status = F.when(F.col("_has_finance"), profitability_status(F.col("avg_profit_margin")))
    return out.select(
        "route_id", "trip_count", "high_delay_count", "avg_passenger_rating", "net_profit", "avg_profit_margin",
        status.alias("profitability_status"),
    )


def daily_network_summary(trips: DataFrame, finance: DataFrame) -> DataFrame:
    ops = (
        trips.filter(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            sum_or_zero("tickets_sold").alias("tickets_sold"),
            F.count_if(high_delay()).alias("high_delay_count"),
        )
    )
    fin = (
        finance.withColumn("day", parse_day_text("date"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            sum_or_zero("net_revenue").alias("net_revenue"),
            F.count_if(lower_is_not("settlement_status", "cocok")).alias("unmatched_count"),
        )
    )
    out = ops.join(fin, "day", "full")
    cols = ("trip_count", "tickets_sold", "high_delay_count", "transaction_count", "net_revenue", "unmatched_count")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# ---- jobs ---------------------------------------------------------------------------------


def route_demand_vs_finance_job(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, ["trips", "finance"])
    return route_demand_vs_finance(t["trips"], t["finance"])


def vehicle_delay_vs_health_job(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, ["trips", "maintenance"])
    return vehicle_delay_vs_health(t["trips"], t["maintenance"])


def route_service_scorecard_job(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, ["trips", "finance"])
    return route_service_scorecard(t["trips"], t["finance"])


def daily_network_summary_job(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, ["trips", "finance"])
    return daily_network_summary(t["trips"], t["finance"])
