"""Repair the order of roles in damaged conversations with as few changes as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn.  Each
turn may be kept, given another role or deleted, and empty turns may be inserted.  Blank turns and repeats of an earlier
turn must go; turns that break off in mid-sentence may stay at a price.

The cheapest repair is the lightest derivation of a goal.  An item says that the first ``i`` turns are dealt with and
which role was put out last.  A deduction combines an item with an edit of the next turn (or an insertion) into another
item.  An agenda always takes up the lightest item, by cost and then by the edits' initials in order, so an item's first
way is its best, and the search ends when the goal comes up.  Long conversations are derived part by part: the items at
the end of one part start the next, and their edits so far are kept once.

Turns are taken in the order of ``turn``, those without one first, then by role and content.  A null role or text counts
as empty.  Rows without a conversation id make up one conversation.  Memory for a conversation grows by a digest and a few
letters for each turn, never by its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import ship_workers

REROLE_OR_INSERT, DELETE, TRUNCATED = 3, 4, 3
ROLES = {"u": "user", "a": "assistant"}
# Role that may follow, by the last role put out.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
PART = 512

WHITE = " \t\n\v\f\r"
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Derivation:
    """The lightest repair of turns that are added one after the other as (role initial, fault)."""

    def __init__(self):
        self.turns: list[tuple[str, str | None]] = []
        # Edits of earlier parts, as a tree: each part's list holds (place in the list before, edits).
        self.history: list[list[tuple[int, str]]] = [[(0, "")]]
        self.items = {"": (0, "0")}  # last role: cost, and edits after the digit that names a branch of the history

    def add(self, initial: str, fault: str | None) -> None:
        if len(self.turns) == PART:
            self._settle(self._derive(whole=False))
            self.turns = []
        self.turns.append((initial, fault))

    def finish(self) -> tuple[int, str]:
        """Cost and edits of the lightest repair."""
        ends = self._derive(whole=True)
        cost, edits = min(ends[role] for role in COMPLETE if role in ends)
        parts, branch = [edits[1:]], int(edits[0])
        for nodes in reversed(self.history):
            branch, before = nodes[branch]
            parts.append(before)
        return cost, "".join(reversed(parts))

    def _derive(self, whole: bool) -> dict[str, tuple[int, str]]:
        """Lightest items behind all turns held, or at least the goal if they end the conversation."""
        agenda = [(cost, edits, 0, role) for role, (cost, edits) in self.items.items()]
        heapify(agenda)
        final, ends = set(), {}
        while agenda and len(ends) < len(FOLLOWS):
            cost, edits, i, last = heappop(agenda)
            if (i, last) in final:
                continue
            final.add((i, last))
            if i == len(self.turns):
                ends[last] = cost, edits
                if whole and last in COMPLETE:
                    break
            for role in FOLLOWS[last]:
                if role in ROLES:
                    heappush(agenda, (cost + REROLE_OR_INSERT, edits + "I", i, role))
            if i == len(self.turns):
                continue
            initial, fault = self.turns[i]
            heappush(agenda, (cost + DELETE, edits + "D", i + 1, last))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED if fault else 0
            for role in FOLLOWS[last]:
                if role == initial:
                    heappush(agenda, (cost, edits + "K", i + 1, role))
                elif role in ROLES:
                    heappush(agenda, (cost + REROLE_OR_INSERT, edits + "R", i + 1, role))
        return ends

    def _settle(self, ends: dict[str, tuple[int, str]]) -> None:
        """Move the edits of ``ends`` to the history, so that one digit stands for them and still compares like them.

        If one item's edits begin with another's, only insertions can follow there, and they stay in the item.
        """
        nodes, self.items, begin = [], {}, None
        for edits, cost, role in sorted((edits, cost, role) for role, (cost, edits) in ends.items()):
            if begin is None or not edits.startswith(begin):
                begin = edits
                nodes.append((int(edits[0]), edits[1:]))
            self.items[role] = cost, f"{len(nodes) - 1}{edits[len(begin):]}"
        self.history.append(nodes)


def _ordered(conversations: DataFrame) -> DataFrame:
    """Role, text, and a digest of both that also settles the order of turns with equal numbers."""
    filled = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return filled.withColumn("digest", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Rows with a mark on each conversation's first."""
    now = object()
    for batch in batches:
        for row in batch.to_pylist():
            yield row["conv_id"] != now, row
            now = row["conv_id"]


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and the edits that repair it.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not follow each other.  ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault.  ``audit`` has the initial of each edit: keep,
    rerole, delete, insert.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, plan = [], None
        for new, row in _by_conversation(batches):
            if new:
                if plan:
                    done.append(finish(plan, repair))
                if len(done) == 1_000:
                    yield pa.RecordBatch.from_pylist(done, schema=schema)
                    done = []
                plan = {"conv_id": row["conv_id"], "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
                repair, seen, turn, before = Derivation(), set(), None, None
            fault = "blank" if row["blank"] else "duplicate" if row["digest"] in seen else "truncated" if row["truncated"] else None
            if fault:
                plan[fault] += 1
            if turn is not None and row["turn"] > turn:
                plan["gaps"] += row["turn"] - turn - 1
            if before is not None and before + row["initial"] not in ("su", "ua", "au"):
                plan["illegal"] += 1
            seen.add(row["digest"])
            turn, before = row["turn"], row["initial"]
            repair.add(row["initial"], fault)
        if plan:
            done.append(finish(plan, repair))
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    def finish(plan: dict, repair: Derivation) -> dict:
        plan["cost"], plan["audit"] = repair.finish()
        return plan

    ship_workers()
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in numbers), ("audit", pa.string())])
    trimmed = F.rtrim("text", F.lit(WHITE))
    turns = _ordered(conversations).select(
        "conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").drop("role").mapInArrow(
        run, f"conv_id long, {PLAN}"
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, str, str]]:
    """Repaired turns as role, text and edit, after a row with the plan for each conversation."""
    audit, at, out, lead = "", 0, 0, 0

    def inserted():
        nonlocal at, out
        while audit[at : at + 1] == "I":
            yield None, role(), "", "I"
            at, out = at + 1, out + 1

    def role():
        return ROLES["ua"[(out - lead) % 2]]

    for new, row in _by_conversation(batches):
        if new:
            yield from inserted()
            audit, at, out = row["plan"]["audit"], 0, 0
            lead = (len(audit) - audit.count("D")) % 2  # an odd number of turns begins with the system's
            yield row, "", "", ""
            continue
        yield from inserted()
        edit, at = audit[at], at + 1
        if edit != "D":
            yield None, row["role"] if edit == "K" else role(), row["text"], edit
            out += 1
    yield from inserted()


def _with_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns in order, each conversation led by its plan, so that texts only stream by."""
    turns = _ordered(conversations).withColumn("plan", F.lit(None).cast(f"struct<{PLAN}>"))
    names = [part.split()[0] for part in PLAN.split(",")]
    leads = plans.select("conv_id", F.struct(*names).alias("plan"))
    return turns.unionByName(leads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("plan").isNull(), "turn", "role", "digest"
    ).select("conv_id", "role", "text", "plan")


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and the ``edit`` that gave the turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, conv_id, turn = [], 0, None, 0
        for lead, role, text, edit in _edited(batches):
            if lead:
                conv_id, turn = lead["conv_id"], 0
                continue
            rows.append({"conv_id": conv_id, "turn": turn, "role": role, "text": text, "edit": edit})
            turn, size = turn + 1, size + 100 + len(text)
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ship_workers()
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *((c, pa.string()) for c in ("role", "text", "edit"))])
    return _with_plans(conversations, plan_repairs(conversations)).mapInArrow(
        run, "conv_id long, turn long, role string, text string, edit string"
    )


def digest_repairs(conversations: DataFrame) -> DataFrame:
    """The plan for each conversation and the digest of its repaired turns, as ``role:text`` lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now, digest = [], None, None
        for lead, role, text, _ in _edited(batches):
            if lead:
                if now:
                    done.append({**now, "repaired_sha256": digest.hexdigest()})
                now, digest, between = {"conv_id": lead["conv_id"], **lead["plan"]}, hashlib.sha256(), ""
                if len(done) == 1_000:
                    yield pa.RecordBatch.from_pylist(done, schema=schema)
                    done = []
                continue
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        if now:
            done.append({**now, "repaired_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    ship_workers()
    numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([*((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return _with_plans(conversations, plan_repairs(conversations)).mapInArrow(run, f"conv_id long, {PLAN}, repaired_sha256 string")
