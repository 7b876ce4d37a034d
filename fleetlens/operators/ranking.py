"""Global row numbers without funnelling the whole table through one task.

``Window.orderBy`` with no partition moves every row to a single partition.
Instead the rows are range-partitioned and sorted in parallel, each partition
is counted (one number per partition), and a partition's rows are numbered
from the running total of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], out: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` (ties in any order)."""
    cuts = [partitions, *order] if partitions else order
    # Checkpointed so the partition sizes and the numbered rows come from the
    # same physical partitioning (a recomputed range shuffle may cut elsewhere).
    parted = materialize(
        df.repartitionByRange(*cuts)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    )
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    # One row per partition: bounded by the partition count.
    return (
        parted.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )
