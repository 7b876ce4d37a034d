"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in a few bits.

Fingerprints within three bits of each other are found by fuzzy keys.  Of four 16-bit segments, one is free of
errors.  The other 48 bits hold two 23-bit words, one of which has one error at most.  The perfect binary Golay
code maps every 23-bit word to the codewords around it, so that words one bit apart share one; its 12-bit index
and the exact segment are the key.  Fingerprints that share a key are compared in full.

A document without words has fingerprint zero, and so has a null text.  Equal fingerprints are joined before any
key is made, so a large group of copies costs one row.

Documents without an id are grouped like others, and come after all with an id when one of a group is to stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import map_documents, one_row_each, read_table, ship_workers
from fleetlens.llm.components import connected_components
from fleetlens.session import materialize

MAX_BITS = 3  # what the keys are made for


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash over shingles of ``words`` words, a repeated one counting each time."""
    import xxhash

    w = text.encode().lower().split()  # bytes: only A-Z change case, only ASCII white space separates
    if not w:
        return 0
    shingles = list(map(b" ".join, zip(*(w[i:] for i in range(words))))) or [b" ".join(w)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), 65_536):
        part = shingles[at : at + 65_536]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in part], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "bits": bits})

    ship_workers()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    return map_documents(texts, run, "doc_id long, text_hash long, bits long")


def golay_neighbours() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of single errors, and six error patterns for each syndrome.

    The patterns lead from a word with that syndrome to the codewords around it: the nearest, within three
    bits, and, where that is three bits off, the five others four bits off.
    """
    generator = 0b101011100011

    def syndrome(word: int) -> int:
        for i in range(22, 10, -1):
            if word >> i & 1:
                word ^= generator << (i - 11)
        return word

    single = [syndrome(1 << i) for i in range(23)]
    near = np.zeros(2048, dtype=np.int64)
    pairs = [(i, j, k) for i in range(23) for j in range(i, 23) for k in range(j, 23)]
    for i, j, k in pairs:
        bits = {i} if i == j == k else {i, j, k}
        if len(bits) == 2:
            continue
        near[np.bitwise_xor.reduce([single[b] for b in bits])] = sum(1 << b for b in bits)
    for i in range(23):
        for j in range(i):
            near[single[i] ^ single[j]] = 1 << i | 1 << j
    around = np.repeat(near[:, None], 6, axis=1)
    for s in range(2048):
        if int(near[s]).bit_count() == 3:
            found = sorted({int(near[s ^ single[i]]) ^ 1 << i for i in range(23)} - {int(near[s])})
            around[s, 1:] = [e for e in found if e.bit_count() == 4]
    return np.array(single), around


def fuzzy_keys(bits: np.ndarray, golay: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and the position of the fingerprint that each key is of."""
    single, around = golay
    low, high = np.arange(4096), np.arange(2048)
    tables = [
        np.bitwise_xor.reduce([np.where(values >> i & 1, single[i + shift], 0) for i in range(width)], axis=0)
        for values, shift, width in ((low, 0, 12), (high, 12, 11))
    ]
    keys, owners = [], []
    x = bits.view(np.uint64)
    for segment in range(4):
        shift = np.uint64(16 * segment)
        exact = (x >> shift & np.uint64(0xFFFF)).astype(np.int64)
        below = x & ((np.uint64(1) << shift) - np.uint64(1))
        rest = below | (x >> shift >> np.uint64(16)) << shift
        for half in range(2):
            word = (rest >> np.uint64(23 * half) & np.uint64((1 << 23) - 1)).astype(np.int64)
            errors = around[tables[0][word & 4095] ^ tables[1][word >> 12]]
            index = (word[:, None] ^ errors) >> 11  # the code is systematic: the upper 12 bits tell the codeword
            first = np.ones(index.shape, dtype=bool)
            first[:, 1:] = errors[:, 1:] != errors[:, :1]
            keys.append(((segment * 2 + half) << 28 | exact[:, None] << 12 | index)[first])
            owners.append(np.nonzero(first)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; unsigned, for ``bitwise_count`` takes absolute values."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _links(bits: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a bucket that a chain of near ones joins: fewer than fingerprints."""
    out, left = [], bits
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _apart(left, at) <= most
            found, left = left[near], left[~near]
            out += [(at, f) for f in found]
            queue += list(found)
    return out


def near_links(distinct: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """``u``, ``v``: pairs of ``bits`` at most ``most`` bits apart, enough of them to join each group."""
    if not 0 <= most <= MAX_BITS:
        raise ValueError(f"the keys find fingerprints up to {MAX_BITS} bits apart, not {most}")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 20_000):
                bits = batch["bits"].to_numpy()[at : at + 20_000]
                key, owner = fuzzy_keys(bits, golay)
                yield pd.DataFrame({"key": key, "bits": bits[owner]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            last = rows["key"].iloc[-1] if len(rows) else None
            whole = rows["key"].to_numpy() != last  # the last bucket may go on in the next batch
            held = rows[~whole]
            yield linked(rows[whole])
        if held is not None:
            yield linked(held)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        key, bits = rows["key"].to_numpy(), rows["bits"].to_numpy()
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.array([], dtype=int)
        sizes = np.diff(np.r_[starts, len(key)])
        pairs = starts[sizes == 2]  # most buckets with company hold two
        pairs = pairs[_apart(bits[pairs], bits[pairs + 1]) <= most] if len(pairs) else pairs
        out = list(zip(bits[pairs], bits[pairs + 1])) if len(pairs) else []
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            out += _links(bits[start : start + size], most)
        return pd.DataFrame(out, columns=["u", "v"], dtype="int64")

    ship_workers()
    golay = golay_neighbours()
    return (
        distinct.select("bits").mapInPandas(spread, "key long, bits long")
        .repartition("key").sortWithinPartitions("key")
        .mapInPandas(compare, "u long, v long")
    )


def first_of_groups(marked: DataFrame, most: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """``bits`` with their ``component``, and of each ``component`` the ``first`` document: smallest id, nulls last."""
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = marked.groupBy("bits").agg(F.min(document).alias("first"))
    joined = connected_components(near_links(distinct, most))
    groups = distinct.join(joined.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    return groups.select("bits", "component"), groups.groupBy("component").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, words: int = 3, most: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` in reach."""
    marked = materialize(fingerprints(docs, words))
    groups, first = first_of_groups(marked, most)
    owners = groups.join(first, "component").select("bits", F.col("first.doc_id").alias("component_id"))
    return marked.join(owners, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 3, most: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group left: the one with the smallest id."""
    _, first = first_of_groups(materialize(fingerprints(docs, words)), most)
    document = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return one_row_each(docs, document, first.select(F.struct("first.doc_id", "first.text_hash")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, up to three differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
