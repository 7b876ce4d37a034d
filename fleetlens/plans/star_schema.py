"""The dashboard's data model: shared dimensions with one spelling per name, and facts that use it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import strip_text
from fleetlens.session import work_dir
from fleetlens.sources.tables import TABLE_NAMES, day_column, load_tables

# Where each dimension's members occur: table, id column, and the column that names them, if it has one.
DIMENSIONS = {
    "route": [("trips", "route_id", "route_name"), ("finance", "route_id", "route_name")],
    "bus": [("trips", "fleet_id", None), ("maintenance", "fleet_id", "fleet_type")],
    "part": [("maintenance", "spare_part_id", "spare_part_name")],
}


def dimension(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Members of one dimension: most frequent name, spellings of it as stored, and rows that carry the id.

    Members are looked for in those of the dimension's tables that are given.  Rows are counted by spelling first, so a member with very many rows is a few rows by the time it is shuffled.
    """
    rows = reduce(DataFrame.unionByName, [
        tables[table].select(F.col(id_col).alias("member_id"), (F.col(label) if label else F.lit(None).cast("string")).alias("_name"))
        for table, id_col, label in DIMENSIONS[name] if table in tables
    ])
    spellings = rows.filter("member_id is not null").groupBy("member_id", "_name").agg(F.count("*").alias("_rows"))
    names = spellings.groupBy("member_id", strip_text("_name").alias("_label")).agg(
        F.count("_name").alias("_variants"), F.sum("_rows").alias("_rows")
    )
    # The smallest pair of negated count and name is the most frequent name, ties going to the smaller string.
    best = F.min(F.when(F.col("_label") != "", F.struct((-F.col("_rows")).alias("n"), F.col("_label").alias("label"))))
    return names.groupBy("member_id").agg(
        best["label"].alias("label"), F.sum("_variants").alias("label_variants"), F.sum("_rows").alias("fact_rows")
    ).select(F.lit(name).alias("dimension"), "member_id", "label", "label_variants", "fact_rows")


def write_star_schema(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write ``dim_<name>.parquet`` and ``fact_<table>.parquet`` to ``out_dir``, replacing earlier ones; all dimensions.

    Facts keep every row.  Their day is a date, and a known id's label stands in place of the name as entered.
    The written dimensions are read back for that, so that Spark knows their size when it plans the joins.
    """
    spark, root, dims = next(iter(tables.values())).sparkSession, out_dir.rstrip("/"), {}
    for name in DIMENSIONS:
        dimension(tables, name).write.mode("overwrite").parquet(f"{root}/dim_{name}.parquet")
        dims[name] = spark.read.parquet(f"{root}/dim_{name}.parquet")
    for table in TABLE_NAMES:
        facts = tables[table].withColumn("date", day_column(table))
        for name, places in DIMENSIONS.items():
            for _, id_col, label in (p for p in places if p[0] == table and p[2]):
                known = dims[name].select(F.col("member_id").alias(id_col), F.col("label").alias("_label"))
                named = F.when(F.col(id_col).isNull(), F.col(label)).otherwise(F.col("_label"))
                facts = facts.join(known, id_col, "left").withColumn(label, named).drop("_label")
        facts.select(*tables[table].columns).write.mode("overwrite").parquet(f"{root}/fact_{table}.parquet")
    return reduce(DataFrame.unionByName, dims.values())


def dashboard_star_schema_job(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    return write_star_schema(load_tables(spark, source), out_dir or work_dir(spark, "dashboard_star_schema"))
