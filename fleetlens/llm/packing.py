"""Pack documents into training sequences of a fixed length.

Each task packs its own documents as they stream by.  It keeps a fixed number of sequences open, puts what is
left of a document after whole sequences into the open one that it fills best, and closes the fullest when
none has room.  What is still open at the end is merged, so that a task leaves one short sequence at most.
The pieces of a sequence, put together by ``offset``, are its token ids.

Null and empty texts hold the end marker alone.  Rows with equal ids are packed each on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import byte_encoding, encode_with_added, map_documents, read_table, ship_workers, tokenizer_path

PIECES = (
    "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"
)


class OpenWindows:
    """At most ``limit`` sequences under construction; a closed one goes to ``closed`` as a list of pieces.

    A piece is ``(doc_id, start, ids, doc_tokens)``.  A gap under ``least`` ids is padded rather than filled
    with a scrap of a document.
    """

    def __init__(self, size: int, limit: int, least: int = 16):
        self.size, self.limit, self.least = size, limit, least
        self.open: list[tuple[int, list]] = []  # room left, pieces
        self.closed: list[list] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        self.closed += [[(doc_id, s, ids[s : s + self.size], len(ids))] for s in range(0, whole, self.size)]
        start = whole
        while start < len(ids):
            need = len(ids) - start
            fits = [(room, i) for i, (room, _) in enumerate(self.open) if room >= need]
            if fits:
                at = min(fits)[1]
            elif len(self.open) < self.limit:
                self.open.append((self.size, []))
                at = len(self.open) - 1
            else:
                at = min(range(len(self.open)), key=lambda i: self.open[i][0])
            room, pieces = self.open[at]
            take = min(room, need)
            if take == need or take >= self.least:
                pieces.append((doc_id, start, ids[start : start + take], len(ids)))
                start += take
                room -= take
            if room == 0 or take < need:
                self.closed.append(pieces)
                self.open.pop(at)
            else:
                self.open[at] = (room, pieces)

    def finish(self) -> None:
        """Pour the open sequences into one another; one at most stays short."""
        room, into = self.size, []
        for doc_id, start, ids, total in (p for _, pieces in sorted(self.open, key=lambda w: w[0]) for p in pieces):
            while len(ids):
                into.append((doc_id, start, ids[:room], total))
                start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                if room == 0:
                    self.closed.append(into)
                    room, into = self.size, []
        if into:
            self.closed.append(into)
        self.open = []


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, windows: int = 64, end_id: int = 0) -> DataFrame:
    """One row for each piece of a document: its token ids, and the sequence and the place in it that it got.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Nothing is shuffled: a sequence holds
    documents of one input partition.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoding, added = byte_encoding(tokenizer)
        packer, next_id = OpenWindows(size, windows), TaskContext.get().partitionId() << 32

        def rows() -> pd.DataFrame:
            nonlocal next_id
            out = []
            for pieces in packer.closed:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    out.append((doc_id, start, len(ids), ids, total, next_id, offset))
                    offset += len(ids)
                next_id += 1
            packer.closed = []
            return pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode_with_added(encoding, added, text)
                ids.append(end_id)
                packer.add(doc_id, np.array(ids, dtype="<i4"))
                if len(packer.closed) >= 500:  # about 2 MB of ids at a time
                    yield rows()
        packer.finish()
        yield rows()

    ship_workers()
    return map_documents(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), run, PIECES)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers, in place of ``ids``."""

    def checksum(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(x, dtype="<i4").tobytes()) for x in ids], dtype="int64")

    ship_workers()
    columns = [F.pandas_udf(checksum, "long")(c).alias("ids_crc32") if c == "ids" else c for c in pieces.columns]
    return pieces.select(*columns)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 1,024 ids, with a checksum of each piece."""
    return with_checksums(pack(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json")))
