"""Each operator against a brute-force version, an exact round trip or held-out data, on rows made up here."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import chat, exact_dedup, packing, page_text, pii, simhash, sketches, suffix_dedup, trie_bpe
from fleetlens.llm.common import tokenizer_path
from fleetlens.llm.components import connected_components
from fleetlens.session import work_dir

# Made up for the tests: nulls, empty and long texts, repeats, and columns whose names the operators use themselves.
ODD = [
    (1, None, "en", 1), (2, "", "en", 2), (3, " \n\t ", None, 3), (4, "one", "en", 4), (5, "one two three four five", "de", 5),
    (6, "One  two\tthree four five", "de", 6), (7, "one two three four five", None, 7), (8, "x" * 20_000, "en", 8),
    (9, "ha " * 3_000, "fr", 9), (10, "Mail ann.b+c@mail.example.com or +1 (555) 010-9999 😀 é", "en", 10),
    (11, "<|endoftext|> card 4111 1111 1111 1111, ip 10.0.0.256 and 10.0.0.25", "en", 11),
]
SCHEMA = "doc_id long, text string, lang string, key long"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


# Personal data


def plain_spans(text):
    found = [(m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m.group().split("."))) < 256]
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 12, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m.group())
            checksum = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
            if low <= len(digits) <= high and (kind == 3 or checksum % 10 == 0):
                found.append((m.span(), kind))
    return [(*span, pii.KINDS[k]) for span, k in sorted(found, key=lambda x: (x[0][0], x[1]))]


def test_strict_spans_are_those_of_the_plain_patterns():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices(rng.choice(["a@.-b1", "0123456789. -+()", "01.2", "a1@.+ -(2)"]), k=rng.randint(1, 45)))
        assert pii.strict_spans(text) == plain_spans(text), text


def test_labelers_teach_the_classifier_who_to_trust():
    # 900 numbers that the gazetteer and the context back, 900 that they speak against, and a labeler at odds.
    model = pii.fit_spans([("number", "0++3", 900), ("number", "0--3", 900), ("number", "+--3", 50)])
    assert model["number", "0++3"] > 0.9 and model["number", "0--3"] < 0.1 and model["number", "+--3"] < 0.5


def test_personal_data_of_odd_rows(odd, empty):
    found = rows(pii.find(odd))
    assert (found[10].n_email, found[10].n_phone, found[11].n_card, found[11].n_ip) == (1, 1, 1, 1)
    assert found[1].spans == "" and len(found) == len(ODD)
    masked = rows(pii.mask(odd))
    assert masked[10].text == "Mail <EMAIL> or <PHONE> 😀 é" and masked[1].text is None and masked[8].text == ODD[7][1]
    assert masked[10].key == 10
    assert pii.find(empty).count() == pii.mask(empty).count() == 0


# Sketches


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(1)
    words = [str(rng.random()) for _ in range(3_000)]
    a, b, part = " ".join(words[:2_000]), " ".join(words[1_000:]), " ".join(words[:500])
    made = spark.createDataFrame([(a, b, part)], "a string, b string, part string").select(
        *(sketches.sketch(F.col(c)).alias(c) for c in ("a", "b", "part"))
    )
    r = made.select(
        sketches.resemblance(F.col("a"), F.col("b")).alias("alike"),
        sketches.containment(F.col("part"), F.col("a")).alias("inside"),
        sketches.distinct_shingles(F.col("a")).alias("n"),
        (sketches.merge(F.array("a", "part")) == F.col("a")).alias("merged"),
    ).first()
    assert abs(r.alike - 1 / 3) < 0.15 and r.inside > 0.75 and abs(r.n / 1_996 - 1) < 0.3 and r.merged


def test_sketches_of_odd_rows(odd):
    found = rows(odd.select("doc_id", sketches.sketch(F.col("text")).alias("s"), sketches.resemblance(F.array().cast("array<long>"), sketches.sketch(F.col("text"))).alias("to_none")))
    assert found[1].s == found[2].s == found[3].s == [] and found[1].to_none == 1.0 and found[4].to_none == 0.0
    assert found[5].s == found[6].s == found[7].s and len(found[5].s) == len(found[9].s) == 1


# Repeated text


def without_repeats(texts, length=100):
    seen, out = set(), {}
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            run = data[at : at + length]
            if run in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(run)
        out[doc_id] = bytes(c for c, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("many", [3, 2_000])
def test_repeated_text_is_cut_to_the_byte(spark, monkeypatch, many):
    monkeypatch.setattr(suffix_dedup, "MANY", many)
    rng = random.Random(5)
    blocks = ["".join(rng.choices("ab ", k=rng.randint(30, 180))) for _ in range(20)] + ["ab" * 70, "x" * 130, "é" * 80]
    texts = [(i, "".join(rng.choices(blocks, k=rng.randint(0, 9)))) for i in range(120)] + [(900, None), (901, "x" * 3_000)]
    found = rows(suffix_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)))
    assert {i: bytes(r.kept) for i, r in found.items()} == without_repeats(texts)


def test_repeated_text_of_an_empty_table(empty):
    assert suffix_dedup.remove_repeats(empty).count() == 0


# Pages


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(1_000):
        a, b = (rng.choices("abc", k=rng.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = page_text.shared_lines(a, b)
        rest = iter(b)
        assert sum(shared) == best[-1][-1] and all(x in rest for x, s in zip(a, shared) if s)


def test_page_text(spark):
    frame = '<body><header>Site</header><nav><li>Home<li>Shop</nav><div>Slogan</div>{}<div class="ad">Buy</div><footer>&copy;</footer>'
    pages = [
        (1, "https://a.example/x/1", frame.format("<article><h1>T&eacute;st</h1><p>One <b>t</b>wo<br>three<p>Same</article>")),
        (2, "https://a.example/x/2?q", frame.format("<article><p>Same<form>Name</form><div class='comments'>Hi</div></article>")),
        (3, "https://b.example/1", frame.format("<div>Words of one page</div>")),
        (4, "https://b.example/2", frame.format("<div>Words of another</div>")),
        (5, None, None),
        (6, "no address", "<script>x('</p>')</script><p>alone"),
    ]
    found = rows(page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)), "page_id")
    assert [found[i].text for i in range(1, 7)] == ["Tést One two three Same", "Same", "Words of one page", "Words of another", "", "alone"]
    assert found[1].n_chars == 23


@pytest.mark.parametrize(
    "html, text",
    [
        ("<div class='content has-sidebar'><article><p>Words</article><div class=sidebar>Links</div></div>", "Words"),
        ("<div class='widget'><main><div class=social>Like</div><article class='post comments'>Words</article></main></div>", "Words"),
        ("<form id=page><article>Words</article>Send</form>", "Words"),
        ("<div class='page sidebar'><p>Words</div><footer>Firm</footer>", "Words"),
        ("<html><head><title>Name</title><body><p>Words</body></html>", "Words"),
        ("<head><title>Name</title><meta charset=utf-8><p>Words", "Words"),
        ("<nav><article>Teaser</article></nav><article>Words<div class=comments><article>Reply</article></div></article>", "Words"),
    ],
)
def test_main_text_survives_what_stands_around_it(html, text):
    assert page_text.main_text(page_text.PageLines(html), None) == text


def test_neighbour_decides_on_lines_marked_by_class_words():
    one, two = (page_text.PageLines(f"<div class='page sidebar'><p>{t}<p>Buy</div>") for t in ("Words", "Others"))
    assert page_text.main_text(one, two) == "Words" and page_text.main_text(two, one) == "Others"


# Packing


def test_packed_pieces_hold_every_id_once(odd, empty):
    from fleetlens.llm.common import byte_encoding, encode_with_added

    path = tokenizer_path("byte_bpe_50k.json")
    encoding, added = byte_encoding(path)
    pieces = packing.pack(odd, path, size=64, windows=3).toPandas()
    lengths = {i: len(encode_with_added(encoding, added, t or "")) + 1 for i, t, *_ in ODD}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert (own["start"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() == lengths[doc_id]
    used = pieces.sort_values("offset").groupby("sequence_id")["length"]
    assert used.sum().max() <= 64 and (used.sum() < 48).sum() <= 3  # a short one for each task
    assert packing.pack(empty, path).count() == 0


def test_packed_sequences_read_back_as_the_texts(odd):
    from fleetlens.llm.common import byte_encoding

    path = tokenizer_path("byte_bpe_50k.json")
    encoding, _ = byte_encoding(path)
    packed = packing.pack(odd, path, size=64, windows=3)
    pieces = packed.toPandas()
    for doc_id, text, *_ in ODD:
        ids = [i for part in pieces[pieces["doc_id"] == doc_id].sort_values("start")["ids"] for i in part]
        assert ids[-1] == 0 and encoding.decode(ids[:-1]) == (text or "")
    sums = packing.with_checksums(packed).toPandas()
    assert list(sums["ids_crc32"]) == [zlib.crc32(np.array(ids, dtype="<u4").tobytes()) for ids in pieces["ids"]]


def test_open_windows_take_the_best_fit():
    w = packing.OpenWindows(10, 2, least=1)
    for doc_id, size in enumerate((6, 7, 3, 5)):
        w.add(doc_id, np.arange(size))
    # 3 fits 7 best; for 5 a new sequence opens.
    assert [[(p[0], len(p[2])) for p in pieces] for pieces in w.closed] == [[(1, 7), (2, 3)]] and len(w.open) == 2


# Exact duplicates


@pytest.mark.parametrize("digits", [64, 1])
def test_exact_duplicates_by_full_text(spark, odd, digits):
    """With one digit of the digest as key, most keys hold different texts."""
    dedup = exact_dedup.ExactDedup(spark, work_dir(spark, "test"), key=lambda d: F.substring(d, 1, digits))
    dedup.add(odd.where("doc_id % 2 = 0"))
    dedup.add(odd.where("doc_id % 2 = 1"))
    found = rows(dedup.compared(odd))
    groups = {}
    for doc_id, text, *_ in ODD:
        groups.setdefault(text or "", []).append(doc_id)
    for text, ids in groups.items():
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids))
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


# Chat


def test_control_strings_in_texts_come_back(spark):
    rng = random.Random(1)
    for _ in range(5_000):
        text = "".join(rng.choices("<|\\>a", k=9))
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    # Made-up turns with control strings, nulls and a repeated row.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|> é"), (1, 1, "assistant", "<\\|im_end|> é"), (2, None, None, None)]
    path = tokenizer_path("byte_bpe_50k.json")
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path)
    back = [(r.conv_id, r.turn, r.role, r.text, r.learned) for r in chat.read_turns(formatted, path).collect()]
    want = [(c, t, r or "", x or "", x if r == "assistant" else "") for c, t, r, x in turns]
    assert sorted(map(str, back)) == sorted(map(str, want))
    found = rows(chat.digest_conversations(chat.read_turns(formatted, path)), "conv_id")
    assert found[1].n_turns == 3 and found[1].loss_sha256 == hashlib.sha256(("<\\|im_end|> é" * 2).encode()).hexdigest()


# BPE


def test_trie_encodes_as_the_library_does(odd):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    library, codec, rng = Tokenizer.from_file(path), trie_bpe.TextCodec(path, memory=500), random.Random(1)
    texts = [t or "" for _, t, *_ in ODD] + ["".join(rng.choices("abcdefghi nopqrstuvw'ÉéßΣ.!?19\n\x1c", k=60)) for _ in range(2_000)]
    texts.append(unicodedata.normalize("NFD", "café Ångström İ"))
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    assert rows(trie_bpe.encode(odd, path))[1].ids == b""


def test_stored_ids_decode_as_the_library_does(odd, empty):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    library, encoded = Tokenizer.from_file(path), trie_bpe.encode(odd, path)
    for row in trie_bpe.decode(encoded, path).collect():
        assert row.text == library.decode(np.frombuffer(row.ids, "<u4").tolist(), skip_special_tokens=False)
    assert trie_bpe.decode(trie_bpe.encode(empty, path), path).count() == 0


# Perplexity


def chain_text(rng, words, size=40):
    """Made-up text in which each word is followed by one of three."""
    at, out = rng.randrange(len(words)), []
    for _ in range(size):
        out.append(words[at])
        at = (at * 3 + rng.randrange(3)) % len(words)
    return " ".join(out)


WORDS = "the house of green river and a stone walks slowly under old bridge with seven lamps in cold rain again".split()


# Near duplicates


def test_keys_meet_for_any_three_flipped_bits():
    rng, golay = np.random.default_rng(3), simhash.golay_neighbours()
    a = rng.integers(0, 2**63, 3_000, dtype=np.uint64).view(np.int64)
    b = a.copy()
    for _ in range(3):
        b ^= np.left_shift(np.int64(1), rng.integers(0, 64, len(a)))
    met = [set(zip(*(x.tolist() for x in simhash.fuzzy_keys(side, golay)))) for side in (a, b)]
    assert {owner for _, owner in met[0] & met[1]} == set(range(len(a)))


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(4)
    base = [rng.choices("abcdefghij", k=60) for _ in range(30)]
    texts = [(i, " ".join(w if rng.random() > 0.01 else "z" for w in base[i % 30])) for i in range(300)] + [(300, None), (301, " ")]
    found = rows(simhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")))
    bits = {i: simhash.fingerprint(t or "") for i, t in texts}
    group = {}
    for i in sorted(bits):
        queue = [i] if i not in group else []
        while queue:
            at = queue.pop()
            if at not in group:
                group[at] = i
                queue += [j for j in bits if j not in group and (bits[j] ^ bits[at]).bit_count() <= 3]
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(int(r.fingerprint, 16) == bits[i] for i, r in found.items()) and found[300].component_id == 300 == found[301].component_id


def test_fingerprint_hashes_as_spark_does(spark):
    shingles = ["the cat sat", "cat sat on", "sat on É"]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint("The  cat\tSAT on É") == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60) if i != 30] + [(7, 7)]
    found = rows(connected_components(spark.createDataFrame(links, "u long, v long")), "node")
    assert {i: r.component for i, r in found.items()} == {i: 0 if i <= 30 else 31 for i in range(61) if i not in (0, 31)}


# The whole pipeline


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    left = packed.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < left < docs.count()
    assert corpus_pipeline.mask_personal_data(spark, docs, folder).schema == docs.schema
