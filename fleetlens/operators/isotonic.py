"""Turn scores into probabilities that match how often the event really happened, never falling as the score rises.

Of all such assignments the one with the smallest squared error pools neighbouring scores that are out of order.  Scores
are counted first; then each range of scores is pooled on its own, and the pools that are left are pooled again.  That
gives the same result as pooling all at once, because a pool of one range can only grow in the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.scaling import attach_statistics
from fleetlens.session import materialize


def pool(events: list[float], counts: list[float]) -> list[int]:
    """Where each pool begins, for values in ascending order of their score with so many ``events`` in ``counts`` cases."""
    starts: list[int] = []
    totals: list[tuple[float, float]] = []
    for i, (event, count) in enumerate(zip(events, counts)):
        start = i
        # Rates are compared as products of whole numbers, so that equal ones are told exactly.
        while totals and totals[-1][0] * count >= event * totals[-1][1]:
            before, start = totals.pop(), starts.pop()
            event, count = event + before[0], count + before[1]
        starts.append(start)
        totals.append((event, count))
    return starts


def calibrate(known: DataFrame, score: str, happened: str) -> DataFrame:
    """Steps of the calibration: ``from_score``, ``to_score`` and the ``probability`` between them.

    ``known`` has scored cases with their outcome; ``happened`` is a boolean column.
    """

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([*batches, empty], ignore_index=True)
        starts = pool(frame["events"].tolist(), frame["cases"].tolist())
        if starts:
            group = pd.Series(0, index=frame.index)
            group.iloc[starts] = 1
            yield frame.groupby(group.cumsum()).agg(
                from_score=("from_score", "first"), to_score=("to_score", "last"), events=("events", "sum"), cases=("cases", "sum")
            )

    schema = "from_score double, to_score double, events long, cases long"
    empty = pd.DataFrame({"from_score": [], "to_score": [], "events": pd.Series(dtype="int64"), "cases": pd.Series(dtype="int64")})
    counts = known.groupBy(F.col(score).alias("from_score")).agg(
        F.count_if(happened).alias("events"), F.count("*").alias("cases")
    ).select("from_score", F.col("from_score").alias("to_score"), "events", "cases")
    ranges = materialize(counts).repartitionByRange("from_score").sortWithinPartitions("from_score").mapInPandas(pooled, schema)
    whole = ranges.repartition(1).sortWithinPartitions("from_score").mapInPandas(pooled, schema)
    return materialize(whole.select("from_score", "to_score", (F.col("events") / F.col("cases")).alias("probability")))


def apply_calibration(scored: DataFrame, steps: DataFrame, score: str, out: str) -> DataFrame:
    """Add ``out``: the probability of the step that each ``score`` lies in.

    A score between two steps takes the lower one, and one below all steps the lowest.  Without steps it stays as it is.
    Distinct scores are matched with the steps in one pass over both in order, and then joined to the rows.
    """
    first = steps.agg(F.min_by("probability", "from_score").alias("_lowest"))
    marks = scored.select(F.col(score).alias("_score")).distinct().withColumn("_step", F.lit(None).cast("double")).unionByName(
        steps.select(F.col("from_score").alias("_score"), F.col("probability").alias("_step"))
    )
    up_to = Window.orderBy("_score").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = marks.withColumn("_found", F.last("_step", ignorenulls=True).over(up_to)).where("_step is null")
    matched = attach_statistics(placed, first).select(
        F.col("_score").alias(score), F.coalesce("_found", "_lowest", "_score").alias(out)
    )
    return scored.join(matched, score)
