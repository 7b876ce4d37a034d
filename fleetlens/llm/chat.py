"""Turn conversations into token ids with a loss mask, one row for each turn.

A turn is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.  The segments are encoded
on their own and the reserved ids are put between them, so that no text can produce one.  In text, ``<|`` is
escaped with a backslash after the ``<``, and a backslash run that already stands there grows by one, which
``unescape`` undoes.  Line breaks and backslashes in a role are escaped as well.  The mask marks the tokens of assistant texts; it follows from running sums over the segments'
lengths.

A null role or text counts as empty.  Rows with equal conversation and turn are formatted each on its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import byte_encoding, encode_text, ship_workers

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

TURN = "conv_id long, turn long, ids array<int>, loss_mask array<tinyint>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*+)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*+)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role ends at the line break, so one inside it is written as a backslash and an n."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def _encoding(path: str):
    """The byte-level encoder with the two markers on the first free ids, and those ids."""
    encoding, _ = byte_encoding(path)
    first = encoding.n_vocab
    return byte_encoding(path, {START: first, END: first + 1})[0], first, first + 1


def assemble(encoding, start_id: int, end_id: int, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and loss mask of all turns in a row, and where each turn begins (with the total at the end)."""
    newline = encoding.encode_ordinary("\n")
    segments, learned = [], []
    for role, text in zip(roles, texts):
        segments += [[start_id], encode_text(encoding, escape_role(role) + "\n"), encode_text(encoding, escape(text)), [end_id, *newline]]
        learned.append(role == LEARNED_ROLE)
    ends = np.cumsum([0, *map(len, segments)])
    change = np.zeros(ends[-1] + 1, dtype=np.int32)
    np.add.at(change, ends[2:-1:4][learned], 1)
    np.add.at(change, ends[3::4][learned], -1)
    ids = np.fromiter((i for s in segments for i in s), dtype=np.int32, count=ends[-1])
    return ids, np.cumsum(change[:-1], dtype=np.int8), ends[::4]


def format_turns(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id``, ``turn``, ``ids`` and ``loss_mask`` (1: learned) of each row.

    A conversation's training sequence is its turns' ids in the order of ``turn``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, start_id, end_id = _encoding(tokenizer)
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                ids, mask, begins = assemble(encoding, start_id, end_id, part["role"].to_pylist(), part["text"].to_pylist())
                begins = pa.array(begins, pa.int32())
                lists = [pa.ListArray.from_arrays(begins, pa.array(x)) for x in (ids, mask)]
                yield pa.RecordBatch.from_arrays([part["conv_id"], part["turn"], *lists], names=["conv_id", "turn", "ids", "loss_mask"])

    ship_workers()
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    return conversations.select("conv_id", "turn", *filled).mapInArrow(run, TURN)


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What ``format_turns`` made, back as ``conv_id``, ``turn``, ``role``, ``text``, the text under the mask
    (``learned``) and the length of the formatted turn in code points (``n_chars``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, start_id, end_id = _encoding(tokenizer)
        for batch in batches:
            rows = []
            for ids, mask in zip(batch["ids"], batch["loss_mask"]):
                first, last = np.flatnonzero(ids == start_id)[0], np.flatnonzero(ids == end_id)[-1]
                role, text = encoding.decode_bytes(ids[first + 1 : last].tolist()).decode().split("\n", 1)
                learned = encoding.decode_bytes(ids[mask == 1].tolist()).decode()
                whole = len(encoding.decode_bytes(ids.tolist()).decode())
                rows.append((unescape_role(role), unescape(text), unescape(learned), whole))
            out = pd.DataFrame(rows, columns=["role", "text", "learned", "n_chars"])
            out.insert(0, "turn", batch["turn"].to_numpy())
            out.insert(0, "conv_id", batch["conv_id"].to_numpy())
            yield out

    ship_workers()
    return formatted.mapInPandas(run, "conv_id long, turn long, role string, text string, learned string, n_chars long")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Number of turns, digests and lengths of each conversation that ``read_turns`` gives.

    Turns stream by in order, so that the longest conversation takes no more memory than a batch of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now["conv_id"] != row["conv_id"]:
                    if now:
                        done.append(now)
                    now = {"conv_id": row["conv_id"], "n_turns": 0, "all": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0}
                now["n_turns"] += 1
                now["all"].update(f"{row['role']}\n{row['text']}\n".encode())
                now["loss"].update(row["learned"].encode())
                now["loss_chars"] += len(row["learned"])
                now["formatted_chars"] += row["n_chars"]
            yield rows(done)
            done = []
        yield rows([now] if now else [])

    def rows(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [
                {"conv_id": c["conv_id"], "n_turns": c["n_turns"], "turns_sha256": c["all"].hexdigest(), "loss_chars": c["loss_chars"], "loss_sha256": c["loss"].hexdigest(), "formatted_chars": c["formatted_chars"]}
                for c in found
            ],
            schema=pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]),
        )

    ship_workers()
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
