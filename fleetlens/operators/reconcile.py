"""Forecasts of a hierarchy, changed as little as possible so that they add up.

Among all values where every node equals the sum of its children, the ones with the smallest sum of squared differences
from the forecasts are wanted.  In a tree they follow from one pass up and one pass down the levels.  Going up, a node's
total is ``own - give * pressure``: ``pressure`` is how much the levels above it are too high, and ``give`` how strongly
the node answers to that.  Going down, the pressure is known and fixes the totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(forecasts: DataFrame, levels: Sequence[str], per: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the reconciled ``value``, to one tree of ``forecasts`` for each combination of the columns ``per``.

    A node's place is in the columns ``levels``, from the broadest to the finest; those below its own level are null.
    Every inner node needs at least one child.
    """
    depth = F.size(F.filter(F.array(*levels), lambda level: level.isNotNull()))
    nodes = forecasts.withColumn("_depth", depth)
    solved = {len(levels): nodes.where(F.col("_depth") == len(levels)).withColumns({"_own": F.col(value), "_give": F.lit(1.0)})}
    for level in range(len(levels) - 1, -1, -1):
        place = [*per, *levels[:level]]
        below = solved[level + 1].groupBy(*place).agg(F.sum("_own").alias("_owns"), F.sum("_give").alias("_gives"))
        solved[level] = nodes.where(F.col("_depth") == level).join(below, place).withColumns({
            "_own": (F.col("_owns") + F.col("_gives") * F.col(value)) / (1 + F.col("_gives")),
            "_give": F.col("_gives") / (1 + F.col("_gives")),
        }).drop("_owns", "_gives")

    done = [solved[0].withColumns({out: F.col("_own"), "_pressure": F.lit(0.0)})]
    for level in range(1, len(levels) + 1):
        place = [*per, *levels[: level - 1]]
        above = done[-1].select(*place, (F.col("_pressure") + F.col(out) - F.col(value)).alias("_pressure"))
        done.append(solved[level].join(above, place).withColumn(out, F.col("_own") - F.col("_give") * F.col("_pressure")))
    return reduce(DataFrame.unionByName, (part.select(*forecasts.columns, out) for part in done))
