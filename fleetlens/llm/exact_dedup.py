"""Streaming removal of documents with equal text.

Arriving documents leave their digest, id and the file they came from in a landing folder.  A stream keeps one
entry for each digest in a disk-backed state store, and never drops it: how many documents had the digest, and the
largest id with the file that holds its text.  Documents whose digest was there before are then compared with that
text byte by byte.  Should the digests of different texts collide, those documents are grouped by their full text.

Of equal texts, the document with the largest id stays.  A null text equals an empty one.  A document that
arrives again with its id counts again, but one row is left of it.  A document without an id is a copy like any other,
and stays only if no document with an id has its text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import one_row_each, part_by_bitmap, read_table
from fleetlens.session import materialize, work_dir

# Keep state on disk, without the megabytes that each partition's store would set aside for its log.
_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class ExactDedup:
    """Groups of equal texts over all documents added so far, kept in ``folder``.

    The same folder continues where an earlier session stopped.  ``key`` makes the state's key from a text's
    SHA-256 digest.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Callable[[Column], Column] = lambda digest: digest):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), key

    def add(self, docs: DataFrame) -> None:
        """Take in ``docs`` and bring the state up to date."""
        digest = F.sha2(F.coalesce("text", F.lit("")), 256)
        docs.select(
            "doc_id", digest.alias("text_sha256"), self.key(digest).alias("key"), F.input_file_name().alias("file")
        ).write.mode("append").parquet(f"{self.folder}/arrivals")
        arrivals = self.spark.readStream.schema("doc_id long, text_sha256 string, key string, file string").parquet(
            f"{self.folder}/arrivals"
        )
        state = arrivals.groupBy("key").agg(
            F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file")).alias("keep")
        )
        before = {name: self.spark.conf.get(name, None) for name in _STORE}
        for name, value in _STORE.items():
            self.spark.conf.set(name, value)
        try:
            state.writeStream.outputMode("update").option("checkpointLocation", f"{self.folder}/progress").trigger(
                availableNow=True
            ).foreachBatch(self._save).start().awaitTermination()
        finally:
            for name, value in before.items():
                self.spark.conf.unset(name) if value is None else self.spark.conf.set(name, value)

    def _save(self, changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.folder}/state/batch={batch}")

    def groups(self) -> DataFrame:
        """``doc_id``, ``text_sha256``, ``key``, ``keep_id``, ``keep_file`` and ``group_size`` by digest alone."""
        latest = (
            self.spark.read.parquet(f"{self.folder}/state")
            .groupBy("key").agg(F.max("group_size").alias("group_size"), F.max("keep").alias("keep"))
            .select("key", "group_size", F.col("keep.doc_id").alias("keep_id"), F.col("keep.file").alias("keep_file"))
        )
        return self.spark.read.parquet(f"{self.folder}/arrivals").drop("file").join(latest, "key")

    def compared(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, true to the full texts.

        ``docs`` holds all documents added so far.
        """
        digest = F.sha2("text", 256)
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", self.key(digest))
        groups = self.groups()
        hits = groups.where("group_size > 1 and doc_id <> keep_id").select("doc_id", "key", "keep_id")
        # Texts that occur once have nothing to be compared with and stay where they are.
        _, copies = part_by_bitmap(texts, F.col("key"), hits.select("key"))
        kept = copies.select(F.col("doc_id").alias("keep_id"), "key", F.col("text").alias("kept_text"))
        unlike = materialize(
            hits.join(copies, ["doc_id", "key"]).join(kept, ["keep_id", "key"]).where("text <> kept_text").select("key").distinct()
        )
        out = ["doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"]
        if unlike.isEmpty():
            return groups.select(*out)
        same = Window.partitionBy("key", "text")
        regrouped = (
            texts.join(unlike, "key").withColumn("text_sha256", digest)
            .withColumn("keep_id", F.max("doc_id").over(same))
            .withColumn("group_size", F.count("*").over(same))
        )
        return groups.join(unlike, "key", "left_anti").select(*out).unionByName(regrouped.select(*out))


def exact_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Groups of equal texts in ``docs``, one row for each document."""
    spark = docs.sparkSession
    dedup = ExactDedup(spark, folder or work_dir(spark, "exact_dedup"))
    dedup.add(docs)
    return dedup.compared(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts left."""
    groups = exact_duplicates(docs).select(F.struct("doc_id", "text_sha256").alias("document"), "group_size", "kept")
    document = F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    single, copies = part_by_bitmap(docs, document, groups.where("group_size > 1").select("document"))
    return single.union(one_row_each(copies, document, groups.where("kept").select("document")))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text."""
    return exact_duplicates(read_table(spark, folder, "documents"))
