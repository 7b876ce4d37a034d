"""Streaming reads of the input tables and keyed change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.snapshot import latest_by_key
from fleetlens.schemas import SCHEMAS


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream from ``path`` (a folder of Parquet files or one file)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a folder or a single file; the file source would take it for a folder.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def with_batch_id(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` plus the ``batch_id`` folder column of a change log."""
    if "batch_id" in schema.fieldNames():
        return schema
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def table_source(source: str, name: str) -> str:
    """Where table ``name`` lives inside an input folder."""
    return f"{source.rstrip('/')}/{name}.parquet"


def write_batch(df: DataFrame, root: str, batch_id: int | str) -> None:
    """Write one batch's rows to its own folder; a replay of the batch replaces it."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_log(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batches of a change log (empty with ``schema`` when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class KeyedLog:
    """A keyed table kept as a log of row versions; reads keep the latest per key.

    ``merge`` writes a batch's own latest version per key into the batch's
    folder, so merging a batch twice changes nothing, and since "latest" is a
    maximum over an ordering, the final state does not depend on how rows were
    split into batches or in which order the batches were merged.
    """

    def __init__(self, spark: SparkSession, root: str, schema, key: str, order: list[str]):
        self.spark, self.root, self.schema, self.key, self.order = spark, root.rstrip("/"), schema, key, order

    def merge(self, batch: DataFrame, batch_id: int | str) -> None:
        latest = latest_by_key(batch.select(*self.schema.fieldNames()), self.key, self.order)
        write_batch(latest, f"{self.root}/log", batch_id)

    def merge_batches(self, rows: DataFrame, batch_col: str) -> None:
        """Merge many batches at once: ``batch_col`` names each row's batch.

        Equivalent to calling :meth:`merge` per batch, as one job: each batch's
        latest version per key lands in that batch's folder, and dynamic
        partition overwrite replaces only the folders of the batches given.
        """
        latest = latest_by_key(
            rows.select(*self.schema.fieldNames(), F.col(batch_col).alias("batch_id")),
            [self.key, "batch_id"], self.order,
        )
        (
            latest.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.root}/log")
        )

    def read(self) -> DataFrame:
        """Latest version per key over all batches."""
        log = read_log(self.spark, f"{self.root}/log", self.schema).select(*self.schema.fieldNames())
        return latest_by_key(log, self.key, self.order)

    def write_snapshot(self) -> DataFrame:
        """Materialise the current state as a plain keyed table and return it."""
        path = f"{self.root}/target"
        self.read().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
