import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from fleetlens.plans import operations as op

JOBS = {
    "trip_daily_demand": op.trip_daily_demand_job,
    "weekday_demand_profile": op.weekday_demand_profile_job,
    "bus_daily_utilisation": op.bus_daily_utilisation_job,
    "fill_daily_gaps": op.fill_daily_gaps_job,
    "forecast_eligibility": op.forecast_eligibility_job,
    "forecast_demand_rule": op.forecast_demand_rule_job,
    "rolling_backtest_mape": op.rolling_backtest_mape_job,
    "route_slot_capacity_plan": op.route_slot_capacity_plan_job,
    "trip_delay_score": op.trip_delay_score_job,
    "delay_risk_rule": op.delay_risk_rule_job,
    "complaint_category_codes": op.complaint_category_codes_job,
    "feedback_keywords_by_category": op.feedback_keywords_by_category_job,
    "feedback_clusters_rule": op.feedback_clusters_rule_job,
}


def test_delay_score_example(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 4), (4, 10), (5, None), (6, -5)],
                               "operational_id long, delay_minutes long")
    got = {r.operational_id: r.delay_risk_probability for r in op.trip_delay_score(df).collect()}
    # b = 1, 2, 4, 10, 0 -> 95th percentile of [0, 1, 2, 4, 10] is 8.8
    assert got[5] is None
    assert abs(got[4] - 1.0) < 1e-12 and abs(got[1] - 1 / 8.8) < 1e-12 and got[6] == 0.0


def test_keywords_example(spark):
    df = spark.createDataFrame([(1, "x", "Kursi rusak, kursi yang AC panas!")],
                               "operational_id long, complaint_category string, feedback_text_clean string")
    row = op.feedback_keywords_by_category(df).collect()[0]
    assert row.keywords == "kursi, rusak, panas" and row.word_count == 4


def test_unicode_blank_feedback_dropped(spark):
    # Made-up comments: only no-break and ideographic spaces, a tab, and one real comment.
    df = spark.createDataFrame(
        [(1, "a", " 　"), (2, "a", "\t "), (3, None, " ok "), (4, "a", None), (5, "b", "")],
        "operational_id long, complaint_category string, feedback_text_clean string",
    )
    assert [r.operational_id for r in op.kept_feedback(df).collect()] == [3]


def test_category_codes_example(spark):
    df = spark.createDataFrame(
        [(1, "x", "t", 5, "r"), (2, None, "t", 4, "r"), (3, "y", "t", None, None), (4, "x", "t", 3, "r")],
        "operational_id long, complaint_category string, feedback_text_clean string, passenger_rating long, "
        "route_name string",
    )
    got = {r.complaint_category: r.code for r in op.complaint_category_codes(df).collect()}
    assert got == {"x": 0, None: -1, "y": 1}


def test_gap_fill_interpolates(spark):
    df = spark.createDataFrame(
        [("R", "n", "s", "2025-01-01", 10), ("R", "n", "s", "2025-01-04", 40)],
        "route_id string, route_name string, departure_slot string, date string, tickets_sold long",
    ).withColumn("date", F.to_date("date"))
    rows = op.filled_tickets(df).orderBy("date").collect()
    assert [r.tickets_sold for r in rows] == [10.0, 20.0, 30.0, 40.0]
    assert [r.is_filled for r in rows] == [False, True, True, False]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_approx_quantiles_within_rank_error(spark, scale):
    src = sf_dir(scale)
    trips = op._trips(spark, src)
    approx = {r.route_id: r for r in op.route_delay_quantiles_approx(trips).collect()}
    exact = (
        trips.filter("route_id is not null and delay_minutes is not null")
        .groupBy("route_id").agg(F.sort_array(F.collect_list("delay_minutes")).alias("v")).collect()
    )
    for r in exact:
        a = approx[r.route_id]
        n = len(r.v)
        assert a.trip_count == n
        tol = max(1, int(0.01 * n))
        for q, got in ((0.5, a.p50), (0.9, a.p90), (0.95, a.p95), (0.99, a.p99)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(r.v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol + 1


def test_distinct_buses_close_to_exact(spark):
    src = sf_dir("sf0.01")
    trips = op._trips(spark, src)
    approx = op.distinct_buses_per_route_approx(trips)
    exact = (
        trips.filter("route_id is not null")
        .groupBy("route_id", "departure_slot")
        .agg(F.count_distinct("fleet_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = approx.join(exact, ["route_id", "departure_slot"]).collect()
    for r in rows:
        assert r.trip_count == r.n
        if r.exact < 100:
            assert r.approx_buses == r.exact
        else:
            assert abs(r.approx_buses - r.exact) <= 0.05 * r.exact


def test_frequent_words_bounds(spark):
    src = sf_dir("sf0.01")
    trips = op._trips(spark, src)
    got = {(r.complaint_category, r.word): r for r in op.feedback_frequent_words_approx(trips).collect()}
    words = op._category_words(op.kept_feedback(trips))
    exact = words.groupBy("complaint_category", "word").count()
    tot = words.groupBy("complaint_category").count().withColumnRenamed("count", "W")
    for r in exact.join(tot, exact.complaint_category.eqNullSafe(tot.complaint_category)).select(
        exact.complaint_category, "word", "count", "W"
    ).collect():
        key = (r.complaint_category, r.word)
        if r["count"] >= 0.01 * r.W:
            assert key in got and r["count"] - 0.005 * r.W <= got[key].approx_count <= r["count"]
        if r["count"] < 0.005 * r.W:
            assert key not in got


def test_delay_summary_counts_reasons_in_plain_aggregates(spark, capsys, monkeypatch):
    rows = [("r", "n", "s", "f", d, why, d >= 30, p) for d, why, p in
            [(40, "rain", 0.5), (10, "jam", 0.25), (10, "jam", 0.0), (0, "rain", 0.25), (20, None, 0.5), (20, None, 0.5), (5, None, 0.0)]]
    rows += [("r", "n", "s", "g", None, None, False, None)]
    trips = spark.createDataFrame(rows, "route_id string, route_name string, departure_slot string, fleet_id string, "
                                        "delay_minutes long, delay_reason string, high_delay boolean, delay_risk_probability double")
    found = {r.fleet_id: r for r in op.summarize_delay_risk(trips).collect()}
    f, g = found["f"], found["g"]
    assert (f.trip_count, f.avg_delay_minutes, f.max_delay_minutes, f.high_delay_count, f.main_delay_reason) == (7, 15.0, 40, 1, "jam")
    assert f.avg_delay_risk_probability == pytest.approx(2 / 7)
    assert (g.trip_count, g.avg_delay_minutes, g.avg_delay_risk_probability, g.main_delay_reason) == (1, None, None, None)
    # Aggregates that keep objects for each group took most of the time over many trips.
    monkeypatch.setattr(op, "global_row_number", lambda df, order, out: df.withColumn(out, F.lit(1)))
    op.summarize_delay_risk(trips).explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
