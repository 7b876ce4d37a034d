"""Forecasts that add up, time to breakdown, parts needed together, use of parts, cost levels: against plain versions."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from conftest import assert_same_rows, duck, sf_dir
from fleetlens.operators.itemsets import association_rules
from fleetlens.operators.reconcile import reconcile
from fleetlens.operators.survival import kaplan_meier
from fleetlens.operators.levels import level_starts, noise_penalty
from fleetlens.plans import finance, stock, workshop
from fleetlens.plans.reference_sql import reference_sql
from fleetlens.sources.tables import load_table


def test_reconciled_values_are_the_nearest_that_add_up(spark):
    # A made-up tree of three levels, twice; the nearest point comes from a general least-squares solver.
    rng = np.random.default_rng(4)
    leaves = [("a", "x", "1"), ("a", "x", "2"), ("a", "y", "1"), ("b", "x", "1"), ("b", "x", "3"), ("b", "x", "4")]
    nodes = sorted({tuple(leaf[:k]) + (None,) * (3 - k) for leaf in leaves for k in range(4)}, key=repr)
    sums = np.array([[all(n is None or n == part for n, part in zip(node, leaf)) for leaf in leaves] for node in nodes], float)
    base = rng.uniform(0, 9, (2, len(nodes)))
    rows = [(day, *node, float(base[day, i])) for day in (0, 1) for i, node in enumerate(nodes)]
    frame = spark.createDataFrame(rows, "day int, l1 string, l2 string, l3 string, f double")
    found = {tuple(r)[:4]: r.out for r in reconcile(frame, ["l1", "l2", "l3"], ["day"], "f", "out").collect()}
    for day in (0, 1):
        want = sums @ np.linalg.lstsq(sums, base[day], rcond=None)[0]
        assert np.allclose([found[day, *node] for node in nodes], want)
    assert len(found) == len(rows)


def test_reconciling_example(spark):
    frame = spark.createDataFrame([(None, None, 12.0), ("R", None, 12.0), ("R", "pagi", 9.0)], "r string, s string, f double")
    assert [round(r.out, 9) for r in reconcile(frame.selectExpr("1 AS day", "*"), ["r", "s"], ["day"], "f", "out").collect()] == [11.0] * 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survival_matches_reference_sql(spark, scale):
    assert_same_rows(workshop.breakdown_survival_job(spark, sf_dir(scale)), reference_sql("breakdown_survival"), sf_dir(scale))


def test_survival_examples(spark):
    runs = spark.createDataFrame([("m", 3, True), ("m", 5, False), ("m", 7, True), (None, 1, False)], "k string, days long, broke boolean")
    found = [tuple(r) for r in kaplan_meier(runs, ["k"], "days", "broke").orderBy("days").collect()]
    assert found == [("m", 3, 3, 1, pytest.approx(2 / 3)), ("m", 7, 1, 1, 0.0)]


def test_runs_end_at_the_next_service_or_breakdown(spark):
    # Made-up jobs of two buses, with each row repeated.
    day = lambda d, m=1: dt.datetime(2025, m, d)
    jobs = [
        (1, "B", " Servis", day(1), day(2)), (2, "B", "perbaikan", day(4), day(5)), (3, "B", "DARURAT", day(3, 4), day(4, 4)),
        (4, "B", "servis", day(3, 4), day(5, 4)), (5, "C", "Servis", day(2), day(2)), (6, None, "Pemeriksaan", day(9, 5), None), (7, "C", "servis", day(1), day(9, 5)),
    ]
    frame = spark.createDataFrame(jobs * 2, "job_id long, fleet_id string, job_type string, opened_at timestamp, completed_at timestamp")
    found = sorted(tuple(r) for r in workshop.service_runs(frame).collect())
    assert found == [("B", day(2), day(3, 4), True), ("B", day(5, 4), day(9, 5), False), ("C", day(2), day(9, 5), False)]


def plain_rules(baskets, one_in):
    count = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for found in combinations(sorted(basket), size):
                count[found] = count.get(found, 0) + 1
    n = len(baskets)
    return {
        (rest := tuple(x for x in found if x != item), item): (c, c / n, c / count[rest], c / count[rest] / (count[item,] / n))
        for found, c in count.items() if len(found) > 1 and c * one_in >= n for item in found
    }


def test_rules_match_direct_counts(spark):
    rng = np.random.default_rng(2)
    baskets = [sorted({f"p{i}" for i in rng.zipf(1.6, rng.integers(1, 7)) if i < 12}) for _ in range(700)]
    baskets = [b for b in baskets if b]
    frame = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    for one_in in (7, len(baskets), 50):
        found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in association_rules(frame, "items", one_in).collect()}
        want = plain_rules(baskets, one_in)
        assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_parts_used_together(spark):
    at = dt.datetime(2025, 5, 1)
    rows = [(bus, at + dt.timedelta(hours=h), part) for bus, h, part in [("1", 0, "A"), ("1", 23, "B"), ("2", 1, "A"), ("2", 1, "B"), ("2", 1, "B"), ("3", 1, "A"), ("4", 1, "C"), ("4", 1, None), (None, 1, "A")]]
    found = stock.parts_used_together(spark.createDataFrame(rows, "fleet_id string, date timestamp, spare_part_id string")).collect()
    assert {(r.antecedent, r.consequent): tuple(r)[2:] for r in found} == {
        ("A", "B"): (2, 0.5, pytest.approx(2 / 3), pytest.approx(4 / 3)), ("B", "A"): (2, 0.5, 1.0, pytest.approx(4 / 3)),
    }
    none = spark.createDataFrame([], "fleet_id string, date timestamp, spare_part_id string")
    assert stock.parts_used_together(none).count() == 0


def plain_levels(values, penalty):
    """All divisions of a short series, the best by cost, then number of levels, then earliest changes."""
    n, found = len(values), []
    for cuts in range(n):
        for starts in combinations(range(1, n), cuts):
            edges = [0, *starts, n]
            runs = [values[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum(((run - run.mean()) ** 2).sum() for run in runs) + penalty * len(runs)
            found.append((round(cost, 9), len(runs), edges[:-1]))
    return min(found)[2]


def test_levels_are_the_best_division():
    rng = np.random.default_rng(3)
    for _ in range(150):
        values = rng.integers(0, 4, rng.integers(1, 10)).astype(float)
        for penalty in (0.0, 0.5, 3.0, noise_penalty(values)):
            assert level_starts(values, penalty) == plain_levels(values, penalty), (values, penalty)


def test_planted_changes_are_found_and_flat_series_have_none():
    rng = np.random.default_rng(5)
    noise = rng.normal(0, 1, 400)
    steps = np.repeat([10.0, 30.0, 5.0, 12.0], 100)
    assert level_starts(noise + steps, noise_penalty(noise + steps)) == [0, 100, 200, 300]
    assert level_starts(noise, noise_penalty(noise)) == [0] and level_starts(np.full(90, 0.1), 0.0) == [0]


def test_cost_levels_example(spark):
    # Made-up transactions: ten weeks at a cost of 10 a ticket, then ten at 20; one row is repeated, one has no tickets.
    monday = dt.date(2025, 1, 6)
    rows = [(i, str(monday + dt.timedelta(weeks=i, days=i % 7)), "R", 2, 20 if i < 10 else 40) for i in range(20)]
    rows += [rows[0], (99, "junk", "R", 1, 900), (98, "2025-12-25", "R", 0, 900), (97, "2025-01-07", None, 1, 900)]
    frame = spark.createDataFrame(rows, "finance_id long, date string, route_id string, tickets_sold long, total_operational_cost long")
    week = lambda i: monday + dt.timedelta(weeks=i)
    assert sorted(map(tuple, finance.route_cost_levels(frame).collect())) == [
        ("R", week(0), week(9), 10, 10.0, None), ("R", week(10), week(19), 10, 20.0, 10.0),
    ]


def plain_part_forecasts(source):
    """Day by day over the whole ledger."""
    moves = duck(source).sql("""
        SELECT DISTINCT ON (move_id) spare_part_id, epoch_us(moved_at) // 86400000000 AS day, lower(trim(move_type)) AS kind, quantity
        FROM part_moves WHERE moved_at IS NOT NULL AND spare_part_id IS NOT NULL AND quantity IS NOT NULL
            AND lower(trim(move_type)) IN ('masuk', 'keluar', 'opname')
    """).fetchall()
    end, demand, first = max(day for _, day, *_ in moves), {}, {}
    for part, day, kind, quantity in moves:
        first[part] = min(first.get(part, day), day)
        demand[part, day] = demand.get((part, day), 0) + (quantity if kind == "keluar" else 0)
    out = {}
    for part, begun in first.items():
        series = [max(demand.get((part, day), 0), 0) for day in range(begun, end + 1)]
        size = interval = last = None
        errors, rolling = [], []
        for i, used in enumerate(series):
            if size is not None:
                errors.append((size / interval - used) ** 2)
                before = series[max(i - 7, 0) : i]
                rolling.append((sum(before) / len(before) - used) ** 2)
            if used and size is None:
                size, interval, last = used, max(i, 1), i
            elif used:
                size, interval, last = size + (used - size) / 10, interval + (i - last - interval) / 10, i
        mean = lambda e: math.sqrt(sum(e) / len(e)) if e else None
        out[part] = (sum(map(bool, series)), size, interval, size / interval if size else 0.0, mean(errors), mean(rolling))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_part_forecasts_equal_a_walk_through_all_days(spark, scale):
    found = {r.spare_part_id: tuple(r)[1:] for r in stock.part_demand_forecast_job(spark, sf_dir(scale)).collect()}
    want = plain_part_forecasts(sf_dir(scale))
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_part_forecast_examples(spark):
    # Made-up moves: P is used on its fifth and ninth day, Q never.
    rows = [(i, dt.datetime(2025, 5, d), part, kind, n) for i, (d, part, kind, n) in enumerate([(1, "P", "Masuk", 9), (5, "P", "Keluar", 4), (9, "P", " keluar", 2), (9, "Q", "Opname", 3)])]
    frame = spark.createDataFrame(rows, "move_id long, moved_at timestamp, spare_part_id string, move_type string, quantity long")
    p, q = sorted(stock.part_demand_forecast(frame).collect())
    assert (p.demand_days, p.demand_size, p.demand_interval, p.daily_forecast) == (2, pytest.approx(3.8), 4.0, pytest.approx(0.95))
    assert p.rmse == 1.0 and tuple(q) == ("Q", 0, None, None, 0.0, None, None)
