"""Reading the input tables with declared schemas and deriving their day column.

Each table lives at ``<source>/<name>.parquet`` (a file or a folder of files),
or ``<source>/<name>.csv`` with a header row when read with ``fmt="csv"``.
Reads are lazy; only the Parquet footers are touched to check the columns, so
filters and projections downstream still reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import parse_day_text, utc_day
from fleetlens.schemas import ID_COLUMNS, SCHEMAS

TABLE_NAMES = ("trips", "maintenance", "finance")


class MissingInputError(ValueError):
    """Raised once, naming every missing table and column."""


def table_path(source: str, name: str, fmt: str = "parquet") -> str:
    return f"{source.rstrip('/')}/{name}.{fmt}"


def _present_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str] | None:
    try:
        if fmt == "csv":
            return spark.read.option("header", True).csv(path).columns
        return spark.read.parquet(path).columns
    except Exception as exc:  # a missing path surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def missing_inputs(spark: SparkSession, source: str, names: Iterable[str], fmt: str = "parquet") -> list[str]:
    """Human-readable list of absent tables and absent declared columns."""
    problems = []
    for name in names:
        present = _present_columns(spark, table_path(source, name, fmt), fmt)
        if present is None:
            problems.append(f"table {name} is missing")
            continue
        absent = [f.name for f in SCHEMAS[name].fields if f.name not in set(present)]
        if absent:
            problems.append(f"table {name} lacks columns {', '.join(absent)}")
    return problems


def _read(spark: SparkSession, source: str, name: str, fmt: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        # Header-mapped columns; unparseable values become null instead of failing the job.
        return (
            reader.option("header", True).option("enforceSchema", False).option("mode", "PERMISSIVE")
            .option("escape", '"').option("multiLine", True).csv(table_path(source, name, fmt))
        )
    return reader.parquet(table_path(source, name, fmt))


def load_tables(
    spark: SparkSession, source: str, names: Iterable[str] = TABLE_NAMES, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read the named tables with their declared schemas (``fmt`` 'parquet' or 'csv').

    Fails with one :class:`MissingInputError` naming every missing table or
    column instead of silently filling absent columns with nulls.
    """
    names = list(names)
    problems = missing_inputs(spark, source, names, fmt)
    if problems:
        raise MissingInputError("; ".join(problems))
    return {n: _read(spark, source, n, fmt) for n in names}


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return load_tables(spark, source, [name])[name]


def day_column(name: str, date_col: str = "date") -> Column:
    """The service or transaction day of a row of table ``name``.

    trips carry a date; maintenance a timestamp whose UTC calendar day is
    used; finance a text date parsed leniently (bad values become null).
    """
    c = F.col(date_col)
    if name == "trips":
        return c.cast("date")
    if name == "maintenance":
        return utc_day(c)
    if name == "finance":
        return parse_day_text(c)
    raise ValueError(f"unknown table {name}")


def with_day(df: DataFrame, name: str, alias: str = "day") -> DataFrame:
    return df.withColumn(alias, day_column(name))


def id_column(name: str) -> str:
    return ID_COLUMNS[name]


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows read and rows whose day is null."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(day_column(name).isNull()).alias("null_day_count"),
        ).select(F.lit(name).alias("table_name"), "row_count", "null_day_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coerce_dates(finance: DataFrame) -> DataFrame:
    """finance_id, the original date text, and the leniently parsed day."""
    return finance.select(
        "finance_id", F.col("date").alias("date_text"), parse_day_text("date").alias("day")
    )
