"""Remove text that stands somewhere before: each byte in a run of ``LENGTH`` bytes that also starts earlier.

A suffix for every byte would take many times the size of the corpus.  So suffixes are sampled by content: in each
run of ``LENGTH`` bytes, the 24 bytes with the smallest hash start one.  Equal runs choose alike, so every pair of
equal runs meets in a pair of sampled suffixes.  A record is a sampled suffix with the stretch of runs that chose it.

1. Sampled splitters range-partition the records by the suffixes' leading bytes.  Each partition is sorted by
   further keys where the first ones tie, and neighbours are compared.  Records of equal stretches are settled: all
   but the earliest are repeats.  Suffixes seen in one stretch only are settled too.
2. What is left are suffixes that begin alike in different surroundings, as at the edges of a copied passage.  Their
   text is fetched, and their runs are compared one by one.  A suffix found in very many surroundings, such as a
   common phrase, has its runs dealt out by their own text, so that they spread over all tasks.

Tasks settle repeats among their own records before anything is shuffled.  Matches never cross documents; earlier
means a smaller ``doc_id``, or an earlier place in the same document.  Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, ship_workers
from fleetlens.session import materialize, work_dir

LENGTH = 100
GRAM = 24
MANY = 2_000  # surroundings of one suffix beyond which its runs are dealt out by their own text
PIECE = 1 << 18  # bytes hashed at a time

RECORD = "key long, context long, doc_id long, start long, runs int"
SPAN = "key long, doc_id long, start long, runs int"
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93)]


def _mix(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    a = a * _ODD[k]
    a ^= a >> np.uint64(29)
    a += b
    return a


def rolling_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``GRAM`` and of the ``LENGTH`` bytes from each position, built from those of powers of two."""
    h = {1: (data.astype(np.uint64) + np.uint64(1)) * _ODD[5]}
    for k, size in enumerate((1, 2, 4, 8, 16, 32)):
        h[2 * size] = _mix(h[size][:-size], h[size][size:], k)
    grams = _mix(h[16][:-8], h[8][16:], 3)
    n = len(data) - LENGTH + 1
    return grams, _mix(_mix(h[64][:n], h[32][64 : 64 + n], 1), h[4][96 : 96 + n], 4)


def sample_suffixes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Key, context, text number, start and number of runs of each record of the texts laid end to end in ``data``."""
    span = LENGTH - GRAM + 1
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        part = data[at : at + PIECE + LENGTH - 1]
        grams, runs = rolling_hashes(part)
        # The smallest hash wins, and the leftmost of equal ones: the place fills the low bits.
        low = (grams * _ODD[0]) >> np.uint64(20) << np.uint64(20) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while 2 * size <= span:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        low = np.minimum(low[: len(runs)], low[span - size : span - size + len(runs)])
        place = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        chosen = place[first]
        text = np.searchsorted(offsets, chosen + at, "right") - 1
        first = np.maximum(first, offsets[text] - at)  # only runs within the suffix's own text
        last = np.minimum(last, offsets[text + 1] - LENGTH - at)
        whole = last >= first
        first, last, chosen, text = first[whole], last[whole], chosen[whole], text[whole]
        lead = np.zeros(len(chosen), dtype=np.uint64)
        for k in range(4):
            lead = lead << np.uint64(8) | part[chosen + k]
        key = lead << np.uint64(32) | grams[chosen] >> np.uint64(32)
        context = _mix(_mix(runs[first], runs[last], 2), ((last - first) << 8 | (chosen - first)).astype(np.uint64), 0)
        yield key.view(np.int64), context.view(np.int64), text, first + at - offsets[text], (last - first + 1).astype(np.int32)


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """The order by the first key, then by the next within runs where it ties, and so on."""
    order = np.argsort(keys[0])
    run = np.cumsum(_changes(keys[0][order]))
    for key in keys[1:]:
        size = np.bincount(run)
        tied = np.flatnonzero(size[run] > 1)
        if not len(tied):
            break
        members = order[tied]
        order[tied] = members[np.lexsort((key[members], run[tied]))]
        run = np.cumsum(_changes(run, key[order]))
    return order


def _changes(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.zeros(len(sorted_keys[0]), dtype=bool)
    new[:1] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _repeats(doc: np.ndarray, start: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Repeated stretches of runs, those that touch or overlap joined.  Their ``runs`` are negative from here on."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], (start + runs)[order]
    reach = np.concatenate([[0], stop[:-1]])
    new = _changes(doc) | (start > reach)
    at = np.flatnonzero(new)
    ends = np.maximum.reduceat(stop, at) if len(at) else stop
    key = (doc[at].astype(np.uint64) * _ODD[1] + start[at].astype(np.uint64) * _ODD[2]).view(np.int64)  # any task will do
    return key, doc[at], start[at], (start[at] - ends).astype(np.int32)


def _rows(names: str, *parts: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in names.split(", ")])


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and where each begins (with the total at the end)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def suffix_records(texts: DataFrame) -> DataFrame:
    """Records of all texts: the earliest of equal ones in a batch, and stretches already known to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes(batch["text"])
            found = list(sample_suffixes(data, offsets))
            if not found:
                continue
            key, context, text, start, runs = map(np.concatenate, zip(*found))
            doc = batch["doc_id"].to_numpy(zero_copy_only=False)[text]
            order = multikey_order(key, context, doc, start)
            key, context, doc, start, runs = (c[order] for c in (key, context, doc, start, runs))
            new = _changes(key, context)
            known = _repeats(doc[~new], start[~new], runs[~new])
            yield _rows(RECORD, (key[new], context[new], doc[new], start[new], runs[new]), (known[0], np.zeros(len(known[0]), np.int64), *known[1:]))

    return texts.mapInArrow(run, RECORD)


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole keys from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch["key"].to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut or held and held[0]["key"][0].as_py() != key[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def compare_suffixes(records: DataFrame) -> DataFrame:
    """Stretches that repeat (``runs`` below zero) and those whose runs must be compared one by one.

    ``runs`` counts 1,000 more where the suffix has ``MANY`` surroundings.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches):
            key, context, doc, start, runs = (table[c].to_numpy() for c in ("key", "context", "doc_id", "start", "runs"))
            known = runs < 0
            out = [(key[known], doc[known], start[known], runs[known])]
            key, context, doc, start, runs = (c[~known] for c in (key, context, doc, start, runs))
            order = multikey_order(key, context, doc, start)
            key, context, doc, start, runs = (c[order] for c in (key, context, doc, start, runs))
            new = _changes(key, context)
            out.append(_repeats(doc[~new], start[~new], runs[~new]))
            key, doc, start, runs = (c[new] for c in (key, doc, start, runs))
            group = np.cumsum(_changes(key)) - 1
            around = np.bincount(group)[group] if len(group) else group
            open_ = around > 1
            out.append((key[open_], doc[open_], start[open_], (runs + 1000 * (around > MANY)).astype(np.int32)[open_]))
            yield _rows(SPAN, *out)

    return records.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, SPAN)


def fetch_runs(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Give each stretch of runs its text (``bytes``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes(batch["text"])
            lists = batch["spans"]
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            key, start, runs = (lists.flatten().field(c).to_numpy() for c in ("key", "start", "runs"))
            doc, begin = batch["doc_id"].to_numpy(zero_copy_only=False)[text], offsets[text] + start
            many = runs > 1000
            known = _repeats(doc[:0], start[:0], runs[:0])
            if many.any():
                # One record for each run, under its own hash; the batch's earliest stands for equal ones.
                count = runs[many] - 1000
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                own = [np.repeat(c[many], count) for c in (doc, start, begin)]
                own[1], own[2] = own[1] + step, own[2] + step
                hashed = np.array([rolling_hashes(data[b : b + LENGTH])[1][0] for b in own[2]], dtype=np.uint64).view(np.int64)
                order = multikey_order(hashed, own[0], own[1])
                new = _changes(hashed[order])
                known = _repeats(own[0][order][~new], own[1][order][~new], np.ones((~new).sum(), np.int64))
                kept = order[new]
                key, doc, start, begin, runs = (
                    np.concatenate([a[~many], b[kept]])
                    for a, b in zip((key, doc, start, begin, runs), (hashed, *own, np.ones(len(hashed), np.int32)))
                )
            pieces = [data[b : b + n + LENGTH - 1].tobytes() for b, n in zip(begin, runs)]
            rows = _rows(SPAN, (key, doc, start, runs), known)
            yield rows.append_column("bytes", pa.array(pieces + [b""] * len(known[0]), pa.binary()))

    listed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "runs")).alias("spans"))
    joined = texts.join(listed.hint("shuffle_hash"), "doc_id", "full")
    filled = joined.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("spans", F.array()).alias("spans"))
    return filled.mapInArrow(run, f"{SPAN}, bytes binary")


def compare_runs(fetched: DataFrame) -> DataFrame:
    """Stretches of runs that an earlier equal run of the same key makes repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches):
            key, doc, start, runs = (table[c].to_numpy() for c in ("key", "doc_id", "start", "runs"))
            known = runs < 0
            out = [(key[known], doc[known], start[known], runs[known])]
            data, offsets = _bytes(table["bytes"].combine_chunks())
            count = np.maximum(runs, 0)
            if count.any():
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(offsets[:-1], count) + step
                hashed = np.concatenate([rolling_hashes(data[p : p + PIECE + LENGTH - 1])[1] for p in range(0, len(data) - LENGTH + 1, PIECE)])[at]
                key, doc, start = np.repeat(key, count), np.repeat(doc, count), np.repeat(start, count) + step
                order = multikey_order(key, hashed, doc, start)
                again = order[~_changes(key[order], hashed[order])]
                out.append(_repeats(doc[again], start[again], np.ones(len(again), np.int64)))
            yield _rows(SPAN, *out)

    return fetched.repartition("key").sortWithinPartitions("key").mapInArrow(run, SPAN)


def cut(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Each text without its repeats: ``doc_id``, ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["spans"].to_pylist()):
                kept, at, count = [], 0, 0
                for start, stop in sorted((s["start"], s["start"] - s["runs"] + LENGTH - 1) for s in spans):
                    if start > at or not count:
                        kept.append(text[at:start])
                        count += 1
                    at = max(at, stop)
                kept = b"".join([*kept, text[at:]])
                rows.append((kept, len(text), len(text) - len(kept), count))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    listed = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "runs")).alias("spans"))
    joined = texts.join(listed.hint("shuffle_hash"), "doc_id", "full")
    filled = joined.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("spans", F.array()).alias("spans"))
    return filled.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def with_unique_ids(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``texts`` with a ``doc_id`` of its own for each row, and which ones replace which, if any do.

    The first of the rows that share an id keeps it.  The others, and rows without an id, get ids above all given ones.
    """
    shared = materialize(texts.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"))
    if shared.isEmpty():
        return texts, None
    same = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    id_only = F.col("texts.doc_id").eqNullSafe(F.col("shared.doc_id"))
    members = texts.alias("texts").join(shared.alias("shared"), id_only).select("texts.*")
    members = materialize(members.withColumn("_nth", F.row_number().over(same)).withColumn("_new", F.monotonically_increasing_id()))
    highest = texts.agg(F.coalesce(F.max("doc_id"), F.lit(0)).alias("_highest"))
    new_id = F.when((F.col("_nth") == 1) & F.col("doc_id").isNotNull(), F.col("doc_id")).otherwise(F.col("_highest") + 1 + F.col("_new"))
    renamed = materialize(members.join(F.broadcast(highest)).select(new_id.alias("doc_id"), F.col("doc_id").alias("given_id"), "text"))
    others = texts.alias("texts").join(shared.alias("shared"), id_only, "left_anti")
    return others.unionByName(renamed.drop("given_id")), renamed.select("doc_id", "given_id")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the text that stands before; see ``cut`` for the columns.

    Each row counts as a document.  Of rows that share an id, one stands in that id's place, and the others come after
    all documents, as rows without an id do; so one copy of a repeated row keeps its text.
    """
    ship_workers()
    spark = docs.sparkSession
    texts, renamed = with_unique_ids(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    table = f"{work_dir(spark, 'suffixes')}/spans"
    compare_suffixes(suffix_records(texts)).write.parquet(table)
    spans = spark.read.parquet(table)
    later = compare_runs(fetch_runs(texts, spans.where("runs > 0")))
    left = cut(texts, spans.where("runs < 0").unionByName(later))
    if renamed is None:
        return left
    named = F.when(F.col("_renamed"), F.col("given_id")).otherwise(F.col("doc_id"))
    return left.join(renamed.withColumn("_renamed", F.lit(True)), "doc_id", "left").select(named.alias("doc_id"), *left.columns[1:])


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated text is gone, in digests."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
