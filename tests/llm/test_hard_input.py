"""Texts, ids and columns that are hard to handle, all made up here."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import chat, exact_dedup, packing, pii, suffix_dedup, trie_bpe
from fleetlens.llm.common import byte_encoding, encode_text, encode_with_added, part_by_bitmap, rows_without, tokenizer_path

HUGE_ID = 2**60 + 1


def test_long_white_space_gets_the_ids_of_the_library():
    path = tokenizer_path("byte_bpe_50k.json")
    library, (encoding, added) = Tokenizer.from_file(path), byte_encoding(path)
    rng = random.Random(1)
    for _ in range(30):
        parts = [rng.choice([" ", "\n", " \n\t", "\xa0", "　 "]) * rng.choice([1, 2, 10_001, 12_000]) + rng.choice(["a", "é1", "!", "'s", "\x1c", "", "<|endoftext|>"]) for _ in range(4)]
        text = rng.choice(["", "x"]) + "".join(parts)
        assert encode_with_added(encoding, added, text) == library.encode(text, add_special_tokens=False).ids
    millions = encode_text(encoding, "a" + " " * 2_000_000 + "b")
    assert encoding.decode(millions) == "a" + " " * 2_000_000 + "b"


def test_very_long_texts_pass_through(spark):
    texts = [(1, " " * 2_000_000 + "x"), (HUGE_ID, "12 34 567 " * 100_000 + "9%"), (None, "line\n" * 200_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    assert {r.doc_id for r in packing.pack(docs, path).select("doc_id").distinct().collect()} == {1, HUGE_ID, None}
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).cast("long").alias("turn"), F.lit("user").alias("role"), "text")
    assert {r.text for r in chat.read_turns(chat.format_turns(turns, path), path).collect()} == {t for _, t in texts}


def test_lists_of_numbers_take_time_in_proportion():
    text = "12 34 567 8901 " * 70_000 + "9%"
    start = time.perf_counter()
    pii.candidates(text)
    assert time.perf_counter() - start < 20


def test_large_ids_survive_beside_nulls(spark):
    docs = spark.createDataFrame([(HUGE_ID, "a@b.example"), (None, "x")], "doc_id long, text string")
    for found in (pii.find(docs), trie_bpe.encode(docs, tokenizer_path("word_bpe_49k.json")), suffix_dedup.remove_repeats(docs)):
        assert {r.doc_id for r in found.collect()} == {HUGE_ID, None}


def test_classifier_finds_spelled_out_addresses(spark):
    said = ["Write to ann [at] mail.com today", "mail ANN AT MAIL DOT COM", "contact bob (at) post (dot) org now"] * 40
    plain = ["look at the dot on page 7", "we met at noon", "order 1234567890"] * 40
    docs = spark.createDataFrame(list(enumerate(said + plain)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find(docs).collect()}
    assert all("spelled_email" in found[i].spans and found[i].n_email == 0 for i in range(len(said)))
    assert not any(found[i].spans for i in range(len(said), len(said + plain)))
    assert not any(r.spans for r in pii.find(docs, model={}).collect())


def test_roles_with_line_breaks_come_back(spark):
    turns = [(1, 0, "user\nx", "hi"), (1, 1, "a\\n\\\nb<|im_end|>", "\n"), (1, 2, "<\\|", "")]
    path = tokenizer_path("byte_bpe_50k.json")
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert sorted(tuple(r)[:4] for r in chat.read_turns(chat.format_turns(table, path), path).collect()) == turns


def test_one_copy_of_a_repeated_row_keeps_its_text(spark):
    a, b = "".join(map(str, range(100))), "x" * 150
    rows = [(1, a), (1, a), (1, b), (2, a), (None, b), (None, "short"), (HUGE_ID, None)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    kept = Counter(bytes(r.kept).decode() for r in found)
    assert kept[a] == 1 and kept["short"] == 1 and sum(n for text, n in kept.items() if text.startswith("x")) == 1


def test_only_possible_members_are_left_to_join(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 7 = 0, null, concat('text ', id)) as text")
    document = F.struct("doc_id", "text")
    found = docs.where("doc_id % 100 = 0").select(document)
    others, unsure = part_by_bitmap(docs, document, found)
    assert others.where("doc_id % 100 = 0").isEmpty() and others.count() + unsure.count() == 20_000
    assert 200 <= unsure.count() < 220
    left = rows_without(docs, document, found)
    assert left.columns == docs.columns and left.count() == 19_800 and left.where("doc_id % 100 = 0").isEmpty()


def test_single_texts_are_not_shuffled(spark, capsys):
    """A copy's text is joined with the kept one, and the long texts without a copy stay out of the joins."""
    docs = spark.range(3_000).selectExpr("id as doc_id", "if(id < 20, 'copy', concat('text ', id)) as text")
    single, copies = part_by_bitmap(docs, F.col("text"), docs.where("doc_id < 20").select("text"))
    assert copies.where("text = 'copy'").count() == 20 and copies.count() < 30
    single.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(19, 3_000))
