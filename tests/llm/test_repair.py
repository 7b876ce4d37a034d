"""Conversation repair against all possible repairs, on turns made up here."""

import hashlib
import random
import re

import pytest

from fleetlens.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
ROLES = {"u": "user", "a": "assistant"}


def all_repairs(turns, most, done=(), edits="", cost=0):
    """Every way of editing ``turns`` (role, text, fault) for at most ``most``: cost, edits and outcome."""
    if cost > most:
        return
    if not turns:
        yield cost, edits, done
    for role in ROLES.values():
        yield from all_repairs(turns, most, (*done, (role, "")), edits + "I", cost + 3)
    if turns:
        (role, text, fault), rest = turns[0], turns[1:]
        yield from all_repairs(rest, most, done, edits + "D", cost + 4)
        if fault in (None, "truncated"):
            extra = 3 if fault else 0
            yield from all_repairs(rest, most, (*done, (role, text)), edits + "K", cost + extra)
            for other in ROLES.values():
                yield from all_repairs(rest, most, (*done, (other, text)), edits + "R", cost + extra + 3)


def cheapest(turns):
    sound = (r for r in all_repairs(turns, 4 * len(turns)) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in r[2])))
    return min(sound)


def faults(turns):
    """Turns with their first fault."""
    seen, out = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


@pytest.mark.parametrize("part", [2, 512])
def test_lightest_of_all_repairs(monkeypatch, part):
    monkeypatch.setattr(repair, "PART", part)
    rng = random.Random(part)
    for _ in range(100):
        turns = [(rng.choice("suaat "), "", rng.choice([None, None, None, "truncated", "blank"])) for _ in range(rng.randint(0, 5))]
        found = repair.Derivation()
        for initial, _, fault in turns:
            found.add(initial, fault)
        assert found.finish() == cheapest(turns)[:2], turns


def test_parts_do_not_change_the_repair(monkeypatch):
    rng = random.Random(3)
    for roles in ("suaat", "u", "ua"):
        turns = [(rng.choice(roles), rng.choice([None, None, "truncated", "duplicate"])) for _ in range(400)]
        results = set()
        for part in (3, 50, 1_000):
            monkeypatch.setattr(repair, "PART", part)
            found = repair.Derivation()
            for turn in turns:
                found.add(*turn)
            results.add(found.finish())
        assert len(results) == 1


def test_repaired_conversations(spark):
    rng = random.Random(5)
    texts = ["Yes.", "And then", " \n", "", "No!", "Why? ", "é😀."]
    talks = {i: [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for i in range(60)}
    rows = [(i, turn * 2 if turn else None, role, text, "x") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    plans = {r.conv_id: r for r in repair.digest_repairs(table).collect()}
    turns = {}
    for r in sorted(repair.repair_turns(table).collect()):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, talk in talks.items():
        cost, audit, outcome = cheapest(faults(talk))
        plan, kinds = plans[i], [f for *_, f in faults(talk)]
        assert (plan.cost, plan.audit, turns.get(i, [])) == (cost, audit, list(outcome)), talk
        assert [plan[k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert plan.gaps == max(len(talk) - 2, 0)
        assert plan.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert plan.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in outcome).encode()).hexdigest()


def test_odd_rows_and_a_very_long_conversation(spark):
    odd = [(None, None, None, None, "x"), (None, 3, "user", "Hi.", "x"), (1, 2**60, "user", "a" * 2_000_000, "x"), (1, 2**60, "user", "a" * 2_000_000, "x")]
    plans = {r.conv_id: r for r in repair.plan_repairs(spark.createDataFrame(odd, SCHEMA)).collect()}
    assert (plans[None].audit, plans[None].blank, plans[None].gaps) == ("DKI", 1, 0)
    assert (plans[1].audit, plans[1].duplicate, plans[1].truncated, plans[1].gaps) == ("DD", 1, 1, 0)
    assert repair.repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0
    long = spark.range(30_000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text")
    plan = repair.digest_repairs(long).first()
    assert len(plan.audit) >= 30_000 and plan.cost == 45_000
