"""Finance reports: settlement reconciliation, route profitability, budget anomalies.

All three are one partial aggregate, a shuffle on a handful of low-cardinality
keys, and a final aggregate; the per-row anomaly scores need one extra pass for
their whole-table statistics (a one-row broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    band,
    finite_or_null,
    lower_is_not,
    numeric_or_zero,
    parse_day_text,
    sum_or_zero,
)
from fleetlens.operators import levels
from fleetlens.operators.scaling import standard_scale, z_scores
from fleetlens.session import ship_by_value
from fleetlens.sources.tables import load_table

PRIORITY_EDGES = (-0.01, 10_000, 50_000, float("inf"))
PRIORITY_LABELS = ("Low", "Medium", "High")

BUDGET_FEATURES = (
    "budget_amount", "actual_amount", "variance_amount", "budget_usage_pct", "total_operational_cost",
)


def settlement_recon(finance: DataFrame) -> DataFrame:
    """Settlement differences per sales channel and settlement status."""
    diff = F.abs(F.col("settlement_diff"))
    agg = (
        finance.filter(F.col("sales_channel").isNotNull() & F.col("settlement_status").isNotNull())
        .groupBy("sales_channel", "settlement_status")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            sum_or_zero("tickets_sold").alias("tickets_sold"),
            sum_or_zero("net_revenue").alias("net_revenue"),
            sum_or_zero("settlement_amount").alias("settlement_amount"),
            sum_or_zero("settlement_diff").alias("total_settlement_diff"),
            F.avg(diff).alias("avg_abs_settlement_diff"),
            F.max(diff).alias("max_abs_settlement_diff"),
        )
    )
    return agg.withColumn(
        "reconciliation_priority", band("avg_abs_settlement_diff", PRIORITY_EDGES, PRIORITY_LABELS)
    )


def profitability_status(mean_margin) -> F.Column:
    """'Rugi' below 0, 'Margin Tipis' below 0.1, else 'Untung' (also for null)."""
    return (
        F.when(mean_margin < 0, F.lit("Rugi"))
        .when(mean_margin < 0.1, F.lit("Margin Tipis"))
        .otherwise(F.lit("Untung"))
    )


def route_profitability(finance: DataFrame) -> DataFrame:
    """Revenue, cost, profit, margin status and dense profit rank per route."""
    agg = (
        finance.filter(F.col("route_id").isNotNull() & F.col("route_name").isNotNull())
        .groupBy("route_id", "route_name")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            sum_or_zero("tickets_sold").alias("tickets_sold"),
            sum_or_zero("net_revenue").alias("net_revenue"),
            sum_or_zero("total_operational_cost").alias("total_operational_cost"),
            sum_or_zero("net_profit").alias("net_profit"),
            F.avg(finite_or_null("profit_margin")).alias("avg_profit_margin"),
            F.avg("break_even_load_factor").alias("avg_break_even_load_factor"),
        )
    )
    # One row per route: a global rank over the aggregated rows is small.
    rank = F.dense_rank().over(Window.orderBy(F.col("net_profit").desc()))
    return agg.withColumns(
        {
            "profitability_status": profitability_status(F.col("avg_profit_margin")),
            "profit_rank": rank.cast("bigint"),
        }
    )


def budget_zscore_scores(finance: DataFrame) -> DataFrame:
    """Rule anomaly score per row from z-scores of usage and absolute variance."""
    scored = z_scores(
        finance,
        {"usage_z": F.col("budget_usage_pct"), "variance_z": F.abs(F.col("variance_amount"))},
    )
    usage = numeric_or_zero("budget_usage_pct")
    score = (F.abs("usage_z") + F.abs("variance_z")) / 2
    return scored.withColumn("anomaly_score", score).withColumn(
        "anomaly_flag",
        F.when((usage > 1) | (F.col("anomaly_score") >= 2), F.lit("Anomaly")).otherwise(F.lit("Normal")),
    )


def budget_standard_scaled(finance: DataFrame) -> DataFrame:
    """The five budget features, standardised over all rows (the forest's input)."""
    return standard_scale(finance, BUDGET_FEATURES)


def summarize_budget_flags(scored: DataFrame) -> DataFrame:
    """Totals per budget category, budget status and anomaly flag."""
    agg = (
        scored.filter(F.col("budget_category").isNotNull() & F.col("budget_status").isNotNull())
        .groupBy("budget_category", "budget_status", "anomaly_flag")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            sum_or_zero("budget_amount").alias("budget_amount"),
            sum_or_zero("actual_amount").alias("actual_amount"),
            sum_or_zero("variance_amount").alias("variance_amount"),
            F.avg(finite_or_null("budget_usage_pct")).alias("avg_budget_usage_pct"),
            F.avg("anomaly_score").alias("avg_anomaly_score"),
        )
    )
    over = F.col("actual_amount") - F.col("budget_amount")
    return agg.withColumn("overbudget_amount", F.when(over > 0, over).otherwise(F.lit(0)).cast("bigint"))


def budget_anomalies_rule(finance: DataFrame) -> DataFrame:
    return summarize_budget_flags(budget_zscore_scores(finance))


MIN_ROWS_FOR_FOREST = 50
# What the totals per category need of a scored row.
SCORED_COLUMNS = (
    "finance_id", "budget_category", "budget_status", "budget_amount", "actual_amount", "variance_amount",
    "budget_usage_pct",
)


def budget_isolation_scores(finance: DataFrame, seed: int = 42) -> DataFrame:
    """Per-row isolation-forest score and flag (z-score rule below 50 rows)."""
    from fleetlens.operators.isolation_forest import isolation_forest_scores

    if finance.limit(MIN_ROWS_FOR_FOREST).count() < MIN_ROWS_FOR_FOREST:
        return budget_zscore_scores(finance).select(*SCORED_COLUMNS, "anomaly_score", "anomaly_flag")
    features = [f"{c}_z" for c in BUDGET_FEATURES]
    scaled = budget_standard_scaled(finance).select(*SCORED_COLUMNS, *features)
    return isolation_forest_scores(scaled, features, contamination=0.08, seed=seed).drop(*features)


def budget_anomalies_model(finance: DataFrame, seed: int = 42) -> DataFrame:
    return summarize_budget_flags(budget_isolation_scores(finance, seed=seed))


def budget_usage_quantiles_approx(finance: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of finite budget usage per category.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    category holding a third of all rows costs no more memory than a small one.
    """
    usage = finite_or_null("budget_usage_pct")
    qs = F.percentile_approx(usage, F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.95)]), F.lit(accuracy))
    agg = (
        finance.filter(F.col("budget_category").isNotNull())
        .groupBy("budget_category")
        .agg(F.count(usage).alias("row_count"), qs.alias("_q"))
    )
    return agg.select(
        "budget_category",
        "row_count",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75", "q95"))],
    )


def clean_for_export(finance: DataFrame) -> DataFrame:
    """Finance rows in export form: ISO day text, non-finite ratios blanked."""
    return finance.select(
        "finance_id",
        F.date_format(parse_day_text("date"), "yyyy-MM-dd").alias("date"),
        finite_or_null("profit_margin").alias("profit_margin"),
        finite_or_null("budget_usage_pct").alias("budget_usage_pct"),
        "net_revenue",
        "settlement_amount",
    )


def non_matched_count(finance: DataFrame) -> F.Column:
    """Aggregate: input rows whose settlement status is not 'cocok' (nulls count)."""
    return F.count_if(lower_is_not("settlement_status", "cocok"))


def monthly_statement(finance: DataFrame) -> DataFrame:
    """Profit and loss per month and route, and per month for the company (null route).

    Each transaction counts once.  ``profit_change`` compares with the calendar month before, where there is one.
    """
    dated = finance.withColumn("month", F.trunc(parse_day_text("date"), "month")).where("month is not null")
    once = dated.select(
        "finance_id", "month", "route_id", "net_revenue", "total_operational_cost", "net_profit"
    ).dropDuplicates(["finance_id"])
    sums = [F.count("*").alias("transaction_count")]
    sums += [sum_or_zero(c).alias(c) for c in ("net_revenue", "total_operational_cost", "net_profit")]
    months = (
        once.groupingSets([["month", "route_id"], ["month"]], "month", "route_id").agg(F.grouping_id().alias("_level"), *sums)
        .where("_level = 1 or (_level = 0 and route_id is not null)")
    )
    route = Window.partitionBy("_level", "route_id")
    before = route.orderBy("month")
    adjacent = F.lag("month").over(before) == F.add_months("month", -1)
    return months.select(
        "month", "route_id", "transaction_count", "net_revenue", "total_operational_cost", "net_profit",
        F.when(F.col("net_revenue") != 0, F.col("net_profit") / F.col("net_revenue")).alias("profit_margin"),
        F.when(adjacent, F.col("net_profit") - F.lag("net_profit").over(before)).alias("profit_change"),
        F.sum("net_profit").over(
            Window.partitionBy("_level", "route_id", F.year("month")).orderBy("month")
        ).alias("ytd_net_profit"),
    )


def route_cost_levels(finance: DataFrame) -> DataFrame:
    """When a route's weekly operating cost per ticket moved to another level, and by how much.

    Transactions are summed by week first, so a series has one value a week however many tickets the route sells.
    """
    ship_by_value(levels)
    once = finance.select(
        "finance_id", "route_id", F.trunc(parse_day_text("date"), "week").alias("week"), "tickets_sold", "total_operational_cost"
    ).dropna().dropDuplicates(["finance_id"])
    weekly = (
        once.groupBy("route_id", "week").agg(F.sum("total_operational_cost").alias("_cost"), F.sum("tickets_sold").alias("_tickets"))
        .filter("_tickets > 0")
        .select("route_id", "week", (F.col("_cost") / F.col("_tickets")).alias("cost"))
    )

    def body(pdf):
        return levels.level_frame(pdf, "route_id", "week", "cost")

    found = weekly.groupBy("route_id").applyInPandas(
        body, "route_id string, first date, last date, n long, mean double, change double"
    )
    return found.toDF("route_id", "first_week", "last_week", "week_count", "cost_per_ticket", "change")


# ---- jobs: (spark, source folder) -> DataFrame -------------------------------------------


def settlement_recon_job(spark: SparkSession, source: str) -> DataFrame:
    return settlement_recon(load_table(spark, source, "finance"))


def route_profitability_job(spark: SparkSession, source: str) -> DataFrame:
    return route_profitability(load_table(spark, source, "finance"))


def budget_zscore_scores_job(spark: SparkSession, source: str) -> DataFrame:
    return budget_zscore_scores(load_table(spark, source, "finance")).select(
        "finance_id", "usage_z", "variance_z", "anomaly_score", "anomaly_flag"
    )


def budget_anomalies_rule_job(spark: SparkSession, source: str) -> DataFrame:
    return budget_anomalies_rule(load_table(spark, source, "finance"))


def budget_standard_scaled_job(spark: SparkSession, source: str) -> DataFrame:
    return budget_standard_scaled(load_table(spark, source, "finance")).select(
        "finance_id", *[f"{c}_z" for c in BUDGET_FEATURES]
    )


def budget_isolation_scores_job(spark: SparkSession, source: str) -> DataFrame:
    return budget_isolation_scores(load_table(spark, source, "finance")).select(
        "finance_id", "anomaly_score", "anomaly_flag"
    )


def budget_anomalies_model_job(spark: SparkSession, source: str) -> DataFrame:
    return budget_anomalies_model(load_table(spark, source, "finance"))


def budget_usage_quantiles_approx_job(spark: SparkSession, source: str) -> DataFrame:
    return budget_usage_quantiles_approx(load_table(spark, source, "finance"))


def clean_for_export_job(spark: SparkSession, source: str) -> DataFrame:
    return clean_for_export(load_table(spark, source, "finance"))


def monthly_statement_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_statement(load_table(spark, source, "finance"))


def route_cost_levels_job(spark: SparkSession, source: str) -> DataFrame:
    return route_cost_levels(load_table(spark, source, "finance"))
