"""Draw documents so that their word statistics come close to a target collection's.

Features are all single words and pairs of neighbouring words, hashed into buckets by CRC-32.  A bucket's gain says how
much more frequent it is in the target than in the documents; a document's weight is the mean gain of its features.
Gumbel noise on the weights turns "the highest scores" into a draw without replacement by importance.

The checksum of a byte string is linear: each byte adds a value that depends only on the byte and its distance from
the end, and the length adds a constant.  Both come from tables, so the checksums of all features of a batch are a few
array operations: look up every byte and XOR over each feature's span.  Features longer than the table are folded block
by block.

A null text has no features and the weight 0.  Rows that repeat are weighed, and may be drawn, each on their own.  A
document without an id is drawn like the others, and comes last among equal scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, ship_workers
from fleetlens.operators.ranking import global_row_number
from fleetlens.session import materialize

REACH = 128  # distances from the end that the table covers
WORDS_AT_ONCE = 200_000


def _contributions() -> np.ndarray:
    """What each byte value (column) adds to the checksum when so many bytes (row) follow it."""
    table = np.zeros((REACH, 256), dtype=np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for distance in range(1, REACH):
        before = table[distance - 1]
        table[distance] = before >> 8 ^ table[0][before & 255]
    return table


CONTRIBUTION = _contributions()
LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], dtype=np.uint32)

# Letters and digits, and every byte of a character beyond ASCII; capital A-Z are lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def long_crc(data: np.ndarray) -> int:
    """CRC-32 of ``data`` of any length, folded block by block."""
    whole = len(data) // REACH * REACH
    backwards = np.arange(REACH - 1, -1, -1)
    blocks = np.bitwise_xor.reduce(CONTRIBUTION[backwards, data[:whole].reshape(-1, REACH)], axis=1).tolist()
    # The checksum so far acts like four more bytes on the beginning of the next block.
    carry = [CONTRIBUTION[REACH - 1 - i].tolist() for i in range(4)]
    crc = 0xFFFFFFFF
    for block in blocks:
        crc = block ^ carry[0][crc & 255] ^ carry[1][crc >> 8 & 255] ^ carry[2][crc >> 16 & 255] ^ carry[3][crc >> 24]
    first = CONTRIBUTION[0]
    for byte in data[whole:].tolist():
        crc = crc >> 8 ^ int(first[(crc ^ byte) & 255])
    return crc ^ 0xFFFFFFFF


def span_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """What each span of ``data`` adds to the checksum of a string in which ``follow`` more bytes come after it."""
    begins = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    distance = np.repeat(lengths + follow - 1, lengths) - within
    return np.bitwise_xor.reduceat(CONTRIBUTION[distance, data[np.repeat(starts, lengths) + within]], begins)


def word_and_pair_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Checksums of the words of ``data``, and of each word joined to the next one by a space."""
    lengths = ends - starts
    words, pairs = np.zeros(len(starts), np.uint32), np.zeros(max(len(starts) - 1, 0), np.uint32)
    linear = np.zeros(len(starts), np.uint32)
    short = np.flatnonzero(lengths <= REACH)
    if len(short):
        linear[short] = span_crcs(data, starts[short], lengths[short], np.zeros(len(short), np.int64))
        words[short] = linear[short] ^ LENGTH[lengths[short]]
    for i in np.flatnonzero(lengths > REACH):
        words[i] = long_crc(data[starts[i] : ends[i]])

    both = lengths[:-1] + 1 + lengths[1:]
    short = np.flatnonzero(both <= REACH)
    if len(short):
        follow = lengths[short + 1]
        left = span_crcs(data, starts[short], lengths[short], follow + 1)
        pairs[short] = left ^ CONTRIBUTION[follow, ord(" ")] ^ linear[short + 1] ^ LENGTH[both[short]]
    space = np.array([ord(" ")], np.uint8)
    for i in np.flatnonzero(both > REACH):
        pairs[i] = long_crc(np.concatenate([data[starts[i] : ends[i]], space, data[starts[i + 1] : ends[i + 1]]]))
    return words, pairs


def pieces(texts: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``size`` bytes: the first one's number, where each begins, and all bytes, lower-cased.

    A space follows each text, so that none of its words runs on into the next.
    """
    first, held, n = 0, [], 0
    for row, text in enumerate(texts.cast(pa.binary()), 1):
        held.append((text.as_py() or b"") + b" ")
        n += len(held[-1])
        if n >= size or row == len(texts):
            yield first, np.cumsum([0, *map(len, held)]), LOWER[np.frombuffer(b"".join(held), np.uint8)]
            first, held, n = row, [], 0


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Row and checksum of the features of ``texts``, bit by bit; so many of the first ones are single words."""
    for first, offsets, data in pieces(texts):
        edges = np.diff(IN_WORD[data].astype(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        owner = first + np.searchsorted(offsets, starts, side="right") - 1
        for at in range(0, len(starts), WORDS_AT_ONCE):
            here = slice(at, at + WORDS_AT_ONCE + 1)  # one word more, for the last pair
            words, pairs = word_and_pair_crcs(data, starts[here], ends[here])
            rows, words = owner[here], words[:WORDS_AT_ONCE]
            joined = rows[:-1] == rows[1:]
            yield np.concatenate([rows[: len(words)], rows[:-1][joined]]), np.concatenate([words, pairs[joined]]), len(words)


def count_buckets(texts: DataFrame, n_buckets: int) -> DataFrame:
    """``bucket`` and ``n``: how many features of the only column's texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, crcs, _ in features(batch[0]):
                total += np.bincount(crcs % n_buckets, minlength=n_buckets)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], names=["bucket", "n"])

    ship_workers()
    return texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, n_buckets: int = 10_000) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in ``target``, rounded down.

    The driver holds one number for each bucket, whatever the size of the tables.
    """
    counts = []
    for texts in (docs, target):
        found = np.zeros(n_buckets)
        for row in count_buckets(texts.select("text"), n_buckets).collect():
            found[row.bucket] = row.n
        counts.append(found)
    (s, t), (all_s, all_t) = counts, (c.sum() for c in counts)
    ratio = (t + 1) * (all_s + n_buckets) / ((s + 1) * (all_t + n_buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for rows, crcs, words in features(batch["text"]):
                n_words += np.bincount(rows[:words], minlength=batch.num_rows)
                n_features += np.bincount(rows, minlength=batch.num_rows)
                total += np.bincount(rows, gains[crcs % len(gains)], minlength=batch.num_rows).astype(np.int64)
            weight = total // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (n_words, n_features, weight))], names=["doc_id", "n_words", "n_features", "weight"]
            )

    ship_workers()
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, as if they came from ``target``.

    Every document is returned with ``n_features``, ``weight``, ``score`` and, where it was drawn, its ``rank``.
    """
    gains = bucket_gains(docs, target)
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weigh(docs, gains).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("eligible")
    )
    # Written once, because cutting the ranking into ranges reads its input twice.
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = global_row_number(materialize(scored), order, "place")
    drawn = ranked.agg(F.floor(F.count_if("eligible") * percent / 100).alias("drawn"))
    return ranked.join(F.broadcast(drawn)).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank")
    )


def resample_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
