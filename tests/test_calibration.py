"""Isotonic calibration against a plain version, and its effect on held-out trips."""

import numpy as np
import pytest
from fleetlens.operators.isotonic import apply_calibration, calibrate, pool
from fleetlens.sources.tables import load_table


def plain_isotonic(scores, late):
    """Largest-lower-mean formula: the fit at a score is the greatest of its runs' smallest means."""
    levels = np.unique(scores)
    n = np.array([(scores == s).sum() for s in levels])
    y = np.array([late[scores == s].sum() for s in levels])
    mean = lambda a, b: y[a : b + 1].sum() / n[a : b + 1].sum()
    k = len(levels)
    return {s: max(min(mean(a, b) for b in range(i, k)) for a in range(i + 1)) for i, s in enumerate(levels)}


def test_pools_are_maximal():
    assert pool([0, 1, 2], [2, 2, 2]) == [0, 1, 2] and pool([2, 1, 0], [2, 2, 2]) == [0] and pool([], []) == []


def test_calibration_is_the_least_squares_fit(spark):
    rng = np.random.default_rng(6)
    scores = rng.integers(0, 40, 900) / 40
    late = rng.random(900) < scores**2
    known = spark.createDataFrame([(float(s), bool(x)) for s, x in zip(scores, late)], "s double, late boolean")
    steps = calibrate(known.repartition(5), "s", "late")
    found = {r.s: r.p for r in apply_calibration(known, steps, "s", "p").distinct().collect()}
    want = plain_isotonic(scores, late)
    assert found.keys() == want.keys() and all(found[s] == pytest.approx(want[s]) for s in want)


def test_scores_between_and_outside_the_steps(spark):
    known = spark.createDataFrame([(0.2, False), (0.2, True), (0.6, True)], "s double, late boolean")
    others = spark.createDataFrame([(0.1,), (0.2,), (0.4,), (0.9,)], "s double")
    found = apply_calibration(others, calibrate(known, "s", "late"), "s", "p").orderBy("s")
    assert [r.p for r in found.collect()] == [0.5, 0.5, 0.5, 1.0]
    none = calibrate(known.limit(0), "s", "late")
    assert [r.p for r in apply_calibration(others, none, "s", "p").orderBy("s").collect()] == [0.1, 0.2, 0.4, 0.9]


def test_error_of_held_out_scores_falls(spark):
    # Made-up scores that are far too sure of themselves; one half calibrates, the other is judged.
    rng = np.random.default_rng(8)
    truth = rng.random(4_000)
    rows = [(i, float(round(t**3, 3)), bool(x)) for i, (t, x) in enumerate(zip(truth, rng.random(4_000) < truth))]
    frame = spark.createDataFrame(rows, "i long, s double, late boolean")
    judged = apply_calibration(frame.where("i % 2 = 1"), calibrate(frame.where("i % 2 = 0"), "s", "late"), "s", "p").toPandas()
    assert ((judged.p - judged.late) ** 2).mean() < 0.8 * ((judged.s - judged.late) ** 2).mean()
