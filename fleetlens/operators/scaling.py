"""Whole-column statistics applied row by row (min-max, z-score, percentile score).

Each operator computes its statistics in ONE aggregate over the input (a
partial aggregate per partition, then one row) and attaches that single row
to every input row with a broadcast: the broadcast side is exactly one row, so
its size is bounded by construction, no pairs are formed, and the fact table
is never shuffled or pulled into an unpartitioned window.  The plan stays
lazy, so an expensive input (a snapshot aggregate) is computed once and its
exchange reused by both branches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import numeric_or_zero


def attach_statistics(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of the one-row aggregate ``stats`` to every row of ``df``."""
    return df.crossJoin(F.broadcast(stats))


def min_max_0_100(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add ``name`` = min-max scaled ``expr`` to 0-100 for each entry.

    Null and NaN inputs count as 0 *before* scaling; a constant column scales
    to 0 on every row.
    """
    tmp = df.withColumns({f"_mm_{k}": numeric_or_zero(v) for k, v in exprs.items()})
    aggs = []
    for k in exprs:
        aggs += [F.min(f"_mm_{k}").alias(f"_lo_{k}"), F.max(f"_mm_{k}").alias(f"_hi_{k}")]
    out = attach_statistics(tmp, tmp.agg(*aggs))
    scaled = {}
    for k in exprs:
        x, lo, hi = F.col(f"_mm_{k}"), F.col(f"_lo_{k}"), F.col(f"_hi_{k}")
        scaled[k] = F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo) * F.lit(100.0))
    drop = [c for k in exprs for c in (f"_mm_{k}", f"_lo_{k}", f"_hi_{k}")]
    return out.withColumns(scaled).drop(*drop)


def z_scores(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add ``name`` = population z-score of ``expr`` for each entry.

    Null, NaN and infinities count as 0 first; zero deviation gives 0.
    """
    tmp = df.withColumns({f"_z_{k}": numeric_or_zero(v) for k, v in exprs.items()})
    aggs = []
    for k in exprs:
        aggs += [F.avg(f"_z_{k}").alias(f"_mu_{k}"), F.stddev_pop(f"_z_{k}").alias(f"_sd_{k}")]
    out = attach_statistics(tmp, tmp.agg(*aggs))
    z = {}
    for k in exprs:
        x, mu, sd = F.col(f"_z_{k}"), F.col(f"_mu_{k}"), F.col(f"_sd_{k}")
        z[k] = F.when((sd == 0) | sd.isNull(), F.lit(0.0)).otherwise((x - mu) / sd)
    drop = [c for k in exprs for c in (f"_z_{k}", f"_mu_{k}", f"_sd_{k}")]
    return out.withColumns(z).drop(*drop)


def standard_scale(df: DataFrame, columns: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Population z-score of each named column, added as ``<column><suffix>``."""
    return z_scores(df, {f"{c}{suffix}": F.col(c) for c in columns})


def percentile_score(
    df: DataFrame, value: Column, out: str, q: float = 0.95, approx_accuracy: int | None = None
) -> DataFrame:
    """0-1 score ``min(value / divisor, 1)`` with divisor the q-quantile of ``value``.

    The divisor falls back to the maximum when the quantile is 0 and to 1 when
    that is 0 too (or there are no values).  ``value`` null gives a null score.
    The exact percentile keeps one counter per distinct value, which is small
    for whole minutes; pass ``approx_accuracy`` for continuous values at scale.
    """
    tmp = df.withColumn("_ps_v", value)
    if approx_accuracy is None:
        quant = F.percentile(F.col("_ps_v").cast("double"), F.lit(q))
    else:
        quant = F.percentile_approx(F.col("_ps_v"), F.lit(q), F.lit(approx_accuracy)).cast("double")
    stats = tmp.agg(quant.alias("_ps_q"), F.max("_ps_v").cast("double").alias("_ps_max"))
    divisor = F.coalesce(
        F.when(F.col("_ps_q") != 0, F.col("_ps_q")),
        F.when(F.col("_ps_max") != 0, F.col("_ps_max")),
        F.lit(1.0),
    )
    ratio = F.col("_ps_v") / divisor
    return (
        attach_statistics(tmp, stats)
        .withColumn(out, F.when(ratio > 1, F.lit(1.0)).otherwise(ratio))
        .drop("_ps_v", "_ps_q", "_ps_max")
    )
