"""What several operators of this package share: reading tables, shipping worker code, byte-level vocabularies."""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize, ship_by_value

SPOTS = 1 << 26
BITS = 1 << 15  # in one row of a bitmap, as bitmap_construct_agg makes them


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_workers()
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ship_workers() -> None:
    """Send this package's functions to Python workers by value, so that executors need not have it installed."""
    ship_by_value(sys.modules[__package__])


def map_documents(docs: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``mapInPandas`` that hands over ``doc_id`` as text: pandas reads longs with a null among them as floats."""
    found = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        run, schema.replace("doc_id long", "doc_id string")
    )
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, led by as many underscores as it takes to differ from all columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def part_by_bitmap(docs: DataFrame, document: Column, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose ``document`` is surely not in the only column of ``found``, and the other rows.

    Every task gets a bitmap of ``SPOTS`` bits with one set at the hash of each value in ``found``.  So most large texts are
    told apart where they are, and only the other rows need a shuffle to be joined.  The size is fixed: the more values
    there are, the more rows are among the others without need.
    """
    place, block, bits = (free_name(docs, name) for name in ("_place", "_block", "_bits"))
    spots = found.select(F.pmod(F.xxhash64(*found.columns), F.lit(SPOTS)).alias("spot"))
    bitmap = materialize(
        spots.groupBy(F.expr(f"spot div {BITS}").alias(block)).agg(F.bitmap_construct_agg(F.col("spot") % BITS).alias(bits))
    )
    marked = docs.withColumn(place, F.pmod(F.xxhash64(document), F.lit(SPOTS)))
    marked = marked.join(F.broadcast(bitmap), F.expr(f"{place} div {BITS} = {block}"), "left")
    byte = f"cast(conv(hex(substring({bits}, cast({place} % {BITS} div 8 as int) + 1, 1)), 16, 10) as bigint)"
    taken = F.expr(f"coalesce(getbit({byte}, cast({place} % 8 as int)) = 1, false)")
    return marked.where(~taken).drop(place, block, bits), marked.where(taken).drop(place, block, bits)


def rows_without(docs: DataFrame, document: Column, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``document`` is not in the only column of ``dropped``; all columns stay as they are.

    ``document`` is a struct that tells documents apart.  Structs with nulls in the same places are equal, so rows
    without an id are found too.
    """
    name = free_name(docs, "_document")
    others, unsure = part_by_bitmap(docs, document, dropped)
    return others.union(unsure.withColumn(name, document).join(dropped.toDF(name), name, "left_anti").drop(name))


def one_row_each(docs: DataFrame, document: Column, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``document`` is in the only column of ``kept``, one for each; the columns' values settle which."""
    name, copy = free_name(docs, "_document"), free_name(docs, "_copy")
    values = [F.col(f"`{f.name.replace('`', '``')}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    first = Window.partitionBy(name).orderBy(F.xxhash64(*values))
    # The semi-join has already dealt the rows out by document, so the window needs no further shuffle.
    found = docs.withColumn(name, document).join(kept.toDF(name), name, "left_semi").withColumn(copy, F.row_number().over(first))
    return found.where(F.col(copy) == 1).drop(name, copy)


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, null where a row has none; a key may hold any share of the rows.

    ``groups`` has one row for each ``key``, with its number of rows ``n``, and should be materialised.  Keys with over
    a thousandth of those rows are at most a thousand, so they are broadcast.  The other keys are joined by a shuffle,
    in which rows that already have their group are spread evenly.
    """
    names = [c for c in groups.columns if c != key]
    large = groups.join(F.broadcast(groups.agg(F.sum("n").alias("_all")))).where("n * 1000 > _all")
    large = large.select(F.col(key).alias("_large"), F.struct(*names).alias("_group"))
    small = groups.select(F.col(key).cast("string").alias("_small"), F.struct(*names).alias("_rest"))
    spread = F.concat(F.lit("spread "), F.xxhash64(*rows.columns))
    found = (
        rows.join(F.broadcast(large), F.col(key) == F.col("_large"), "left")
        .withColumn("_by", F.when(F.col("_large").isNull(), F.col(key).cast("string")).otherwise(spread))
        .join(small.hint("merge"), F.col("_by") == F.col("_small"), "left")
    )
    group = F.coalesce("_group", "_rest")
    return found.select(*rows.columns, *(group[name].alias(name) for name in names))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, in ``folder`` or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte.

    Visible Latin-1 characters stand for themselves; the others follow from code point 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


# How byte-level vocabularies of this family cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoding(path: str, reserved: dict[str, int] | None = None):
    """A fast encoder for a byte-level ``tokenizers`` file, and its added tokens by text.

    ``reserved`` adds ids that ``encode_ordinary`` never gives but ``decode_bytes`` knows.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte_of = {letter: b for b, letter in byte_letters().items()}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added | (reserved or {})), added


# White space as Unicode defines it, in runs that the splitting pattern above cannot take at once.
LONG = 10_000
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)


def encode_text(encoding, text: str) -> list[int]:
    """Ids of ``text`` of any length and content.

    A run of white space is one piece without its last character, which belongs to what follows.  Long runs are cut out
    by that rule before the pattern sees them.
    """
    if len(text) < LONG:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def encode_with_added(encoding, added: dict[str, int], text: str) -> list[int]:
    """Ids of ``text``; the vocabulary's added tokens keep their own ids where their text occurs."""
    if not any(token in text for token in added):
        return encode_text(encoding, text)
    parts = re.split("(" + "|".join(map(re.escape, added)) + ")", text)
    return [i for k, part in enumerate(parts) for i in ([added[part]] if k % 2 else encode_text(encoding, part))]
