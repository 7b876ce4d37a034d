"""Latest whole row per key, as an aggregate rather than a window.

``max_by(struct(row), struct(order...))`` is combined map-side: every input
partition reduces to one candidate per key before the shuffle, so a key that
holds a third of all rows costs one row of shuffle per partition instead of
sending all its rows to a single sorting task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def latest_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Rows with a null key or a null ordering column are ignored.  Remaining ties
    go to any one of the tied rows.  ``count_as`` adds the number of rows
    considered per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    valid = F.lit(True)
    for c in [*keys, *order]:
        valid = valid & F.col(c).isNotNull()
    aggs = [F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.filter(valid).groupBy(*keys).agg(*aggs)
    select = [F.col(f"_latest.{c}").alias(c) for c in cols]
    if count_as:
        select.append(F.col(count_as))
    return out.select(*select)
