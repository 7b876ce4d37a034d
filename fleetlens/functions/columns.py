"""Column expressions with the null, NaN and rounding rules the reports need.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: ColumnOrName) -> Column:
    """The value when it is a finite number; NaN and +/-infinity become null."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def numeric_or_zero(c: ColumnOrName) -> Column:
    """Finite value as double, with null, NaN and infinities replaced by 0."""
    return F.coalesce(finite_or_null(_col(c).cast("double")), F.lit(0.0))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def lower_is(c: ColumnOrName, value: str) -> Column:
    """True when the lower-cased text is exactly ``value``; false for null."""
    return F.coalesce(F.lower(_col(c)) == F.lit(value), F.lit(False))


def lower_is_not(c: ColumnOrName, value: str) -> Column:
    """Negation of :func:`lower_is`: a null counts as "not equal"."""
    return ~lower_is(c, value)


def strip_text(c: ColumnOrName) -> Column:
    """The text without surrounding white space of any kind."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def label_key(c: ColumnOrName) -> Column:
    """A label as it is compared: lower case, without surrounding white space."""
    return F.lower(strip_text(c))


def round_half_even(c: ColumnOrName, decimals: int) -> Column:
    """Scale, round half to even, unscale (NumPy's rounding rule)."""
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def band(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label right-closed bins ``(edges[i], edges[i+1]]``; values outside get null."""
    if len(edges) != len(labels) + 1:
        raise ValueError("band needs one more edge than labels")
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def clip_upper(c: ColumnOrName, hi: float) -> Column:
    """min(c, hi) keeping null as null."""
    c = _col(c)
    return F.when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def clip_lower(c: ColumnOrName, lo: float) -> Column:
    """max(c, lo) keeping null as null."""
    c = _col(c)
    return F.when(c < F.lit(lo), F.lit(lo)).otherwise(c)


def utc_day(c: ColumnOrName) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int")
    )


# Layouts accepted for day values written as text, tried in this order.
DAY_TEXT_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy")


def parse_day_text(c: ColumnOrName, formats: Sequence[str] = DAY_TEXT_FORMATS) -> Column:
    """Lenient text -> date: trim, try each layout, impossible or junk values give null."""
    s = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    parsed = [F.to_date(F.try_to_timestamp(s, F.lit(fmt))) for fmt in formats]
    return F.coalesce(*parsed)


def mode_of(c: ColumnOrName) -> Column:
    """Most frequent non-null value, ties going to the smallest (for low-cardinality labels)."""
    return F.mode(_col(c), deterministic=True)
