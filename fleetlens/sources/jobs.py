"""Jobs over the raw tables: load report, lenient dates, validation, quarantine."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import work_dir
from fleetlens.sources.tables import TABLE_NAMES, coerce_dates, load_summary, load_table, load_tables
from fleetlens.sources.validation import quarantine, read_raw_tables, validate_tables


def load_bus_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Read the three tables with declared schemas; rows and null days per table."""
    return load_summary(load_tables(spark, source))


def coerce_dates_job(spark: SparkSession, source: str) -> DataFrame:
    return coerce_dates(load_table(spark, source, "finance"))


def validate_input_job(spark: SparkSession, source: str) -> DataFrame:
    """Violations table over the tables as stored (missing columns are counted)."""
    return validate_tables(read_raw_tables(spark, source))


def quarantine_invalid_rows_job(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Outcome counts per table: null_date, conflicting_id, repeat, valid.

    The rows go to ``out_dir``: ``valid/<table>.parquet``, and ``quarantine/<table>.parquet`` with their outcome.
    """
    return write_quarantined(load_tables(spark, source), out_dir or work_dir(spark, "quarantine_invalid_rows"))[1]


def write_quarantined(tables: dict[str, DataFrame], out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split ``tables`` into valid and quarantined rows, replacing earlier ones; the valid tables and the counts."""
    spark, root = next(iter(tables.values())).sparkSession, out_dir.rstrip("/")

    def split(name: str) -> tuple[DataFrame, DataFrame]:
        parts = quarantine(tables[name], name)
        parts.valid.write.mode("overwrite").parquet(f"{root}/valid/{name}.parquet")
        parts.rejected.write.mode("overwrite").parquet(f"{root}/quarantine/{name}.parquet")
        valid = spark.read.schema(tables[name].schema).parquet(f"{root}/valid/{name}.parquet")
        rejected = spark.read.parquet(f"{root}/quarantine/{name}.parquet")
        outcomes = valid.select(F.lit("valid").alias("outcome")).unionByName(rejected.select("outcome"))
        return valid, outcomes.groupBy(F.lit(name).alias("table_name"), "outcome").agg(F.count("*").alias("row_count"))

    # The tables do not depend on each other, so the cluster works on all of them at once.
    with ThreadPool(len(TABLE_NAMES)) as pool:
        valid, counts = zip(*pool.map(split, TABLE_NAMES))
    return dict(zip(TABLE_NAMES, valid)), reduce(DataFrame.unionByName, counts)
