"""From raw documents to packed training sequences: judge, deduplicate, mask and pack.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and read again as
the next stage's ``docs``.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import exact_dedup, packing, perplexity, pii, simhash
from fleetlens.llm.common import read_table, tokenizer_path
from fleetlens.session import work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return perplexity.drop_unlikely(docs, perplexity.trusted_labels(read_table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pii.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; their results stay in the session's shared folder."""
    docs, out = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
