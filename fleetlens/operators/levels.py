"""Where a series moves to another level: the best division into unbroken runs of nearly constant values.

This module imports only NumPy and pandas so its functions can be shipped to Python workers by value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def noise_penalty(values: np.ndarray) -> float:
    """Price of one more level: a jump must stand out from the usual differences between neighbours."""
    if len(values) < 2:
        return 0.0
    return 2 * math.log(len(values)) * float(np.mean(np.diff(values) ** 2))


def level_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where each level begins, such that squared distances from the levels' means plus ``penalty`` for each are least.

    Ties go to fewer levels, then to earlier changes.  A start is given up for good once even a free new level would have
    been cheaper, so that a long series with regular changes takes time in proportion to its length.
    """
    n = len(values)
    x = values - values[0]  # equal values give exact zeros
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    slack = 1e-11 * (squares[-1] + penalty)  # differences below this are rounding
    cost, starts = np.zeros(n + 1), [()] * (n + 1)
    open_starts = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        total = cost[open_starts] + np.maximum(spread, 0)
        least = total.min()
        tied = open_starts[total <= least + slack]
        starts[end] = min(((*starts[s], int(s)) for s in tied), key=lambda found: (len(found), found))
        cost[end] = least + penalty
        open_starts = np.append(open_starts[total <= cost[end] + slack], end)
    return list(starts[n])


def level_frame(pdf: pd.DataFrame, key: str, at: str, value: str) -> pd.DataFrame:
    """Grouped-map body: one row for each level of one series, with its mean and the change from the one before."""
    pdf = pdf.sort_values(at)
    values = pdf[value].to_numpy(dtype="float64")
    starts = level_starts(values, noise_penalty(values))
    ends = [*starts[1:], len(values)]
    means = np.array([values[s:e].mean() for s, e in zip(starts, ends)])
    times = pdf[at].to_numpy()
    return pd.DataFrame({
        key: pdf[key].iloc[0], "first": times[starts], "last": times[np.array(ends) - 1], "n": np.subtract(ends, starts),
        "mean": means, "change": [None, *np.diff(means)],
    })
