"""Importance resampling against zlib's checksums and a plain version of the draw, on texts made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from fleetlens.llm import importance

SCHEMA = "doc_id long, text string, rank string, place long"


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return words, [zlib.crc32(f.encode()) for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def made_up_texts():
    rng = random.Random(1)
    odd = [None, "", " \n", "A", "Ab cD", "x" * 1_000 + " y", "y " + "é" * 70 + " " + "z" * 128 + " b " + "q" * 127, "w" * 128 + " " + "v" * 300]
    return odd + ["".join(rng.choices("aZ9é 中-\x00😀", k=rng.choice([3, 50, 3_000]))) for _ in range(120)]


@pytest.mark.parametrize("at_once", [7, 200_000])
def test_checksums_equal_those_of_zlib(monkeypatch, at_once):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", at_once)
    texts, found = made_up_texts(), {}
    for rows, crcs, _ in importance.features(pa.array(texts)):
        for row, crc in zip(rows.tolist(), crcs.tolist()):
            found.setdefault(row, []).append(crc)
    for row, text in enumerate(texts):
        assert sorted(found.get(row, [])) == sorted(plain_features(text)[1]), text


def test_draw_equals_a_plain_version(spark):
    docs = [(i * 3, text) for i, text in enumerate(made_up_texts())] + [(2**60 + 1, "words " * 30), (7, "words " * 30)]
    target = ["é 中 a9 words", None, "zz"]
    count = lambda texts: Counter(crc % 10_000 for t in texts for crc in plain_features(t)[1])
    s, t = count(x for _, x in docs), count(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    want, eligible = {}, []
    for doc_id, text in docs:
        words, crcs = plain_features(text)
        weight = sum(gain[c % 10_000] for c in crcs) // max(len(crcs), 1)
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[doc_id] = (len(crcs), weight, score, None)
        if len(words) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: len(eligible) // 4], 1):
        want[doc_id] = (*want[doc_id][:3], rank)
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA).repartition(5)
    found = importance.resample(table, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == want and any(r.rank for r in found)


def test_draw_of_repeated_nameless_and_no_rows(spark):
    target = spark.createDataFrame([("one two",)], "text string")
    rows = [(None, "one two " * 20, "", 0), (5, "one two " * 20, "", 0), (5, "one two " * 20, "", 0), (6, None, "", 0)]
    found = importance.resample(spark.createDataFrame(rows, SCHEMA), target, percent=100).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3] and len(found) == 4
    none = spark.createDataFrame([], SCHEMA)
    assert importance.resample(none, target).count() == 0
    assert importance.resample(spark.createDataFrame(rows, SCHEMA), none).count() == 4
