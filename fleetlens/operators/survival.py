"""How long things last, when some of them are still running at the end of the records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(runs: DataFrame, keys: Sequence[str], length: str, ended: str) -> DataFrame:
    """Share of runs that outlast each ``length`` at which one ended by the event (``ended`` is true).

    A run that stopped otherwise counts as at risk up to its length, and is no event.  Runs are counted by length before
    anything is put in order, so the windows see one row for each key and length, however many runs there are.
    """
    counts = runs.groupBy(*keys, length).agg(F.count("*").alias("_runs"), F.count_if(ended).alias("events"))
    by_length = Window.partitionBy(*keys).orderBy(length)
    at_risk = F.sum("_runs").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product(1 - F.col("events") / F.col("at_risk")).over(by_length)
    return counts.withColumn("at_risk", at_risk).withColumn("survival", left).filter("events > 0").select(
        *keys, length, "at_risk", "events", "survival"
    )
