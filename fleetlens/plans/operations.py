"""Operations reports from trips: daily demand and forecasts, delay risk, feedback.

The forecast path is: daily roll-up (partial + final aggregate on the series
key and day), gap fill and profile (one window over one row per series-day),
then a seven-day expansion joined to a per-route-slot capacity aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import band, clip_lower, finite_or_null, mode_of, round_half_even, sum_or_zero
from fleetlens.operators import text
from fleetlens.operators.ranking import global_row_number
from fleetlens.operators.scaling import percentile_score
from fleetlens.operators.timeseries import (
    fill_daily_gaps,
    future_days,
    rolling_backtest,
    series_profile,
    with_overall_mape,
)
from fleetlens.sources.tables import load_table

SERIES_KEYS = ("route_id", "route_name", "departure_slot")
DELAY_KEYS = ("route_id", "route_name", "departure_slot", "fleet_id")
HORIZON = 7
HIGH_DELAY_MINUTES = 30
RISK_EDGES = (-0.01, 0.33, 0.66, 1.0)
RISK_LABELS = ("Low", "Medium", "High")


def _keys_present(keys) -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


# ---- demand ------------------------------------------------------------------------------


def trip_daily_demand(trips: DataFrame) -> DataFrame:
    """Per route, route name, slot and day: tickets, trips, mean occupancy and frequencies."""
    return (
        trips.filter(_keys_present([*SERIES_KEYS, "date"]))
        .groupBy(*SERIES_KEYS, "date")
        .agg(
            sum_or_zero("tickets_sold").alias("tickets_sold"),
            F.count(F.lit(1)).alias("trip_count"),
            F.avg(finite_or_null("occupancy_rate")).alias("avg_occupancy_rate"),
            F.avg("current_frequency").alias("avg_current_frequency"),
            F.avg("recommended_frequency").alias("avg_recommended_frequency"),
        )
    )


def daily_tickets(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(_keys_present([*SERIES_KEYS, "date"]))
        .groupBy(*SERIES_KEYS, "date")
        .agg(sum_or_zero("tickets_sold").alias("tickets_sold"))
    )


def filled_tickets(trips: DataFrame) -> DataFrame:
    """Dense daily ticket series per route and slot (interpolated gaps flagged)."""
    return fill_daily_gaps(daily_tickets(trips), SERIES_KEYS, "date", "tickets_sold")


def ticket_profiles(trips: DataFrame) -> DataFrame:
    return series_profile(filled_tickets(trips), SERIES_KEYS, "tickets_sold", window=HORIZON)


def forecast_eligibility(trips: DataFrame) -> DataFrame:
    return ticket_profiles(trips).select(
        *SERIES_KEYS, "first_date", "last_date", "observed_days", "filled_days", "eligible",
        F.when(F.col("eligible"), F.lit("holt_winters")).otherwise(F.lit("rolling_average")).alias("model_method"),
    )


def route_slot_capacity(trips: DataFrame) -> DataFrame:
    """Mean seat capacity per route and slot over all trips (route name ignored)."""
    return trips.groupBy("route_id", "departure_slot").agg(F.avg("capacity_seats").alias("_capacity"))


def forecast_rows(forecasts: DataFrame, capacity: DataFrame) -> DataFrame:
    """Seven dated rows per series from a ``forecast`` column and ``last_date``.

    ``forecasts`` carries the series keys, ``last_date``, ``forecast`` (one
    value per series or per horizon day via ``_h``) and ``model_method``.
    """
    rows = forecasts.join(capacity, ["route_id", "departure_slot"], "left")
    f = clip_lower(F.col("forecast"), 0.0)
    cap = F.col("_capacity")
    return rows.select(
        "forecast_date", *SERIES_KEYS,
        round_half_even(f, 2).alias("predicted_tickets_sold"),
        round_half_even(cap, 2).alias("avg_capacity_seats"),
        F.when(cap > 0, F.ceil(f / cap)).cast("bigint").alias("recommended_frequency_python"),
        "model_method",
    )


def forecast_demand_rule(trips: DataFrame) -> DataFrame:
    """Seven-day rolling-average forecast and departures needed, per series."""
    prof = ticket_profiles(trips).select(
        *SERIES_KEYS, "last_date", F.col("rolling_forecast").alias("forecast"),
        F.lit("rolling_average").alias("model_method"),
    )
    return forecast_rows(future_days(prof, "last_date", HORIZON), route_slot_capacity(trips))


def rolling_backtest_mape(trips: DataFrame) -> DataFrame:
    filled = filled_tickets(trips)
    prof = series_profile(filled, SERIES_KEYS, "tickets_sold", window=HORIZON)
    per_series = rolling_backtest(filled, SERIES_KEYS, prof.filter("eligible"), "tickets_sold", HORIZON, HORIZON)
    return with_overall_mape(per_series, SERIES_KEYS)


def route_slot_capacity_plan(trips: DataFrame) -> DataFrame:
    """Per series: rule forecast and departures it needs against today's frequency."""
    prof = ticket_profiles(trips)
    cap = route_slot_capacity(trips)
    freq = (
        trips.filter(_keys_present(SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(F.avg("current_frequency").alias("avg_current_frequency"))
    )
    f = clip_lower(F.col("rolling_forecast"), 0.0)
    plan = prof.join(cap, ["route_id", "departure_slot"], "left").join(freq, list(SERIES_KEYS), "left")
    needed = F.when(F.col("_capacity") > 0, F.ceil(f / F.col("_capacity"))).cast("bigint")
    return plan.select(
        *SERIES_KEYS,
        round_half_even(f, 2).alias("forecast_tickets"),
        needed.alias("needed_frequency"),
        "avg_current_frequency",
        (needed - F.col("avg_current_frequency")).alias("frequency_gap"),
    )


def weekday_demand_profile(trips: DataFrame) -> DataFrame:
    """Per route, slot and weekday (0 = Monday): service days, trips, tickets and occupancy.

    The weekly shape of demand that timetables are planned against; the
    seasonal forecast models the same seven-day cycle.
    """
    rows = trips.filter(_keys_present(["route_id", "departure_slot", "date"]))
    agg = rows.groupBy("route_id", "departure_slot", F.weekday("date").alias("weekday")).agg(
        F.count_distinct("date").alias("day_count"),
        F.count(F.lit(1)).alias("trip_count"),
        sum_or_zero("tickets_sold").alias("tickets_sold"),
        F.avg(finite_or_null("occupancy_rate")).alias("avg_occupancy_rate"),
    )
    return agg.select(
        "route_id", "departure_slot", F.col("weekday").cast("bigint"), "day_count", "trip_count", "tickets_sold",
        (F.col("tickets_sold") / F.col("day_count")).alias("avg_daily_tickets"), "avg_occupancy_rate",
    )


def bus_daily_utilisation(trips: DataFrame) -> DataFrame:
    """Per bus and service day: trips, routes served, tickets, seats offered and load factor.

    ``load_factor`` is tickets over seats on the day's trips with seats
    recorded, null when there are none; idle days have no row.
    """
    agg = (
        trips.filter(F.col("fleet_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("fleet_id", "date")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_distinct("route_id").alias("route_count"),
            sum_or_zero("tickets_sold").alias("tickets_sold"),
            sum_or_zero("capacity_seats").alias("seats_offered"),
            F.sum(F.when(F.col("capacity_seats") > 0, F.coalesce("tickets_sold", F.lit(0)))).alias("_on_seats"),
            F.sum(F.when(F.col("capacity_seats") > 0, F.col("capacity_seats"))).alias("_seats"),
        )
    )
    return agg.withColumn(
        "load_factor",
        F.col("_on_seats") / F.col("_seats"),
    ).drop("_on_seats", "_seats")


# ---- delay risk --------------------------------------------------------------------------


def high_delay() -> F.Column:
    return F.coalesce(F.col("delay_minutes") >= HIGH_DELAY_MINUTES, F.lit(False))


def trip_delay_score(trips: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Per trip: 30-minute label and delay score relative to the 95th percentile."""
    b = clip_lower(F.col("delay_minutes"), 0)
    return percentile_score(
        trips, b, "delay_risk_probability", q=0.95, approx_accuracy=approx_accuracy
    ).withColumn("high_delay", high_delay())


def summarize_delay_risk(scored: DataFrame) -> DataFrame:
    """Group trips by route, slot and bus; rank groups by mean risk and band them."""
    # Trips are first summed up per reason: counting reasons within a group would take a slower kind of aggregate.
    by_reason = scored.filter(_keys_present(DELAY_KEYS)).groupBy(*DELAY_KEYS, "delay_reason").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("delay_minutes").cast("double")).alias("delay"),
        F.count("delay_minutes").alias("delays"),
        F.max("delay_minutes").alias("max_delay"),
        F.count_if(F.col("high_delay")).alias("high"),
        F.sum("delay_risk_probability").alias("risk"),
        F.count("delay_risk_probability").alias("risks"),
    )
    reason = F.when(F.col("delay_reason").isNotNull(), F.struct((-F.col("trips")).alias("order"), "delay_reason"))
    agg = by_reason.groupBy(*DELAY_KEYS).agg(
        F.sum("trips").alias("trip_count"),
        F.expr("sum(delay) / nullif(sum(delays), 0)").alias("avg_delay_minutes"),
        F.max("max_delay").alias("max_delay_minutes"),
        F.sum("high").alias("high_delay_count"),
        F.expr("sum(risk) / nullif(sum(risks), 0)").alias("avg_delay_risk_probability"),
        F.min(reason)["delay_reason"].alias("main_delay_reason"),
    )
    # Means are ranked at 12 decimals so that float summation order (which
    # differs between engines and partitionings) cannot reorder equal means.
    order = [
        round_half_even("avg_delay_risk_probability", 12).desc_nulls_last(),
        round_half_even("avg_delay_minutes", 12).desc_nulls_last(),
        *[F.col(k).asc() for k in DELAY_KEYS],
    ]
    # One group per route, slot and bus grows with the fleet: number the groups
    # with a range-partitioned global row number instead of a one-task window.
    ranked = global_row_number(agg, order, out="risk_rank")
    return ranked.withColumn("risk_category", band("avg_delay_risk_probability", RISK_EDGES, RISK_LABELS))


def delay_risk_rule(trips: DataFrame) -> DataFrame:
    return summarize_delay_risk(trip_delay_score(trips))


def delay_risk_rule_approx(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`delay_risk_rule` with a bounded-memory estimate of the 95th percentile."""
    return summarize_delay_risk(trip_delay_score(trips, approx_accuracy=accuracy))


def route_delay_quantiles_approx(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    qs = F.percentile_approx(
        F.col("delay_minutes"), F.array(*[F.lit(q) for q in (0.5, 0.9, 0.95, 0.99)]), F.lit(accuracy)
    )
    agg = (
        trips.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.count("delay_minutes").alias("trip_count"), qs.alias("_q"))
    )
    return agg.select(
        "route_id", "trip_count",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p95", "p99"))],
    )


def distinct_buses_per_route_approx(trips: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct buses per route and slot with mergeable HLL sketches.

    Sketches are a fixed size per group (``2**lg_config_k`` registers at most)
    and count exactly while a group holds few distinct values.
    """
    return (
        trips.filter(F.col("route_id").isNotNull())
        .groupBy("route_id", "departure_slot")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("fleet_id"), lg_config_k)).alias("approx_buses"),
        )
    )


# ---- feedback ----------------------------------------------------------------------------


def kept_feedback(trips: DataFrame) -> DataFrame:
    """Trips whose feedback has a visible character (texts are not trimmed)."""
    return trips.filter(text.has_visible_text(F.col("feedback_text_clean")))


def _category_words(kept: DataFrame) -> DataFrame:
    return text.keyword_words(kept, "feedback_text_clean", ["complaint_category", "operational_id"])


def _top_category_words(kept: DataFrame) -> DataFrame:
    """Keywords and word totals per complaint category.

    Passengers often write the same few words, so equal comments are counted first and split into words once.
    """
    comments = kept.groupBy("complaint_category", "feedback_text_clean").agg(
        F.count(F.lit(1)).alias("comments"), F.min("operational_id").alias("operational_id")
    )
    words = text.keyword_words(comments, "feedback_text_clean", ["complaint_category", "operational_id", "comments"])
    return text.top_words(words, ["complaint_category"], ["operational_id", "pos"], times="comments")


def feedback_keywords_by_category(trips: DataFrame) -> DataFrame:
    """Six most frequent meaningful words per complaint category."""
    kept = kept_feedback(trips)
    cats = kept.select("complaint_category").distinct()
    kw = _top_category_words(kept)
    return cats.join(kw, cats.complaint_category.eqNullSafe(kw.complaint_category), "left").select(
        cats.complaint_category,
        F.coalesce(kw.keywords, F.lit("")).alias("keywords"),
        F.coalesce(kw.word_count, F.lit(0)).cast("bigint").alias("word_count"),
    )


def _category_profiles(kept: DataFrame) -> DataFrame:
    """Per complaint category: size, rating, routes, first text and first id."""
    agg = kept.groupBy("complaint_category").agg(
        F.count(F.lit(1)).alias("feedback_count"),
        F.avg("passenger_rating").alias("_rating"),
        mode_of("route_name").alias("dominant_route"),
        F.min_by("feedback_text_clean", "operational_id").alias("sample_feedback"),
        F.min("operational_id").alias("first_operational_id"),
    )
    # One row per category: the global window is over a handful of rows.
    code = F.row_number().over(
        Window.partitionBy(F.col("complaint_category").isNull()).orderBy("first_operational_id", "complaint_category")
    ) - 1
    return agg.withColumn(
        "code", F.when(F.col("complaint_category").isNull(), F.lit(-1)).otherwise(code).cast("bigint")
    )


def complaint_category_codes(trips: DataFrame) -> DataFrame:
    prof = _category_profiles(kept_feedback(trips))
    return prof.select(
        "complaint_category", "code", "first_operational_id", F.col("feedback_count").alias("row_count")
    )


def feedback_clusters_rule(trips: DataFrame) -> DataFrame:
    """Feedback grouped by complaint category, each group profiled with keywords."""
    kept = kept_feedback(trips)
    prof = _category_profiles(kept)
    kw = _top_category_words(kept)
    joined = prof.join(kw, prof.complaint_category.eqNullSafe(kw.complaint_category), "left")
    return joined.select(
        prof.code.alias("feedback_cluster"),
        "feedback_count",
        round_half_even("_rating", 2).alias("avg_passenger_rating"),
        prof.complaint_category.alias("dominant_complaint_category"),
        "dominant_route",
        "sample_feedback",
        F.coalesce(kw.keywords, F.lit("")).alias("cluster_keywords"),
    )


def feedback_frequent_words_approx(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    words = _category_words(kept_feedback(trips))
    return text.frequent_words(words, ["complaint_category"], min_share).select(
        "complaint_category", "word", "approx_count", "word_total"
    )


# ---- jobs ---------------------------------------------------------------------------------


def _trips(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "trips")


def trip_daily_demand_job(spark, source):
    return trip_daily_demand(_trips(spark, source))


def bus_daily_utilisation_job(spark, source):
    return bus_daily_utilisation(_trips(spark, source))


def weekday_demand_profile_job(spark, source):
    return weekday_demand_profile(_trips(spark, source))


def fill_daily_gaps_job(spark, source):
    return filled_tickets(_trips(spark, source))


def forecast_eligibility_job(spark, source):
    return forecast_eligibility(_trips(spark, source))


def forecast_demand_rule_job(spark, source):
    return forecast_demand_rule(_trips(spark, source))


def rolling_backtest_mape_job(spark, source):
    return rolling_backtest_mape(_trips(spark, source))


def route_slot_capacity_plan_job(spark, source):
    return route_slot_capacity_plan(_trips(spark, source))


def trip_delay_score_job(spark, source):
    return trip_delay_score(_trips(spark, source)).select(
        "operational_id", "delay_minutes", "high_delay", "delay_risk_probability"
    )


def delay_risk_rule_job(spark, source):
    return delay_risk_rule(_trips(spark, source))


def delay_risk_rule_approx_job(spark, source):
    return delay_risk_rule_approx(_trips(spark, source))


def route_delay_quantiles_approx_job(spark, source):
    return route_delay_quantiles_approx(_trips(spark, source))


def distinct_buses_per_route_approx_job(spark, source):
    return distinct_buses_per_route_approx(_trips(spark, source))


def complaint_category_codes_job(spark, source):
    return complaint_category_codes(_trips(spark, source))


def feedback_keywords_by_category_job(spark, source):
    return feedback_keywords_by_category(_trips(spark, source))


def feedback_clusters_rule_job(spark, source):
    return feedback_clusters_rule(_trips(spark, source))


def feedback_frequent_words_approx_job(spark, source):
    return feedback_frequent_words_approx(_trips(spark, source))
