"""Archives written and read back, and damaged on purpose, with pages made up here."""

import base64
import gzip
import hashlib
import random

import pytest

from fleetlens.llm import warc
from fleetlens.session import work_dir

PAGES = [
    (5, "https://a.example/1", "<p>one</p>", "x"), (3, "https://a.example/2\r\nWARC-Type: x", "<p>one</p>", "x"), (9, None, "<p>one</p>", "x"),
    (1, "https://a.example/3", None, "x"), (2, "https://a.example/4", "", "x"), (2**60 + 1, "u", "WARC/1.1\r\n\r\n\r\nü😀\0", None),
    (None, "u", "<p>one</p>", "x"), (None, "u", "<p>two</p>", "x"), (7, "u", "long " * 300_000, "x"), (8, "u", "<p>two ", "x"), (8, "u", "<p>two ", "x"),
]
SCHEMA = "page_id long, url string, html string, n string"


def b32(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 500)
    folder = work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), folder)
    read = warc.read_archives(spark, folder)
    assert read.where("problem is not null").count() == 0
    first = {"<p>one</p>": 3, "": 1, None: 1}
    want = [(i, len((t or "").encode()), b32(t), *(("response", None) if first.get(t, i) == i else ("revisit", first[t]))) for i, _, t, _ in PAGES]
    assert sorted(map(tuple, warc.page_index(read).collect()), key=repr) == sorted(want, key=repr)
    stored = {r.record_id: r for r in read.where("record_type = 'response'").collect()}
    assert bytes(stored[f"<urn:x-page:{2**60 + 1}>"].payload).decode() == PAGES[5][2]
    assert stored["<urn:x-page:3>"].target_uri == "https://a.example/2%0D%0AWARC-Type:%20x"


def test_short_contents_need_not_be_revisits(spark):
    folder = work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), folder, revisit_from=1)
    kinds = {r.page_id: r.record_type for r in warc.page_index(warc.read_archives(spark, folder)).collect()}
    assert (kinds[1], kinds[2], kinds[5]) == ("response", "response", "revisit")


def test_no_pages(spark):
    folder = work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_archives(spark, folder).count() == 0


def records(n=6):
    return [warc.record(i, "u", f"<p>page {i} {random.Random(i).random()}</p>".encode() * 9, None, "2025-01-01T00:00:00Z") for i in range(n)]


@pytest.mark.parametrize("pack", [warc.member, bytes])
def test_every_damaged_byte_costs_one_record_at_most(pack):
    parts = [pack(r) for r in records()]
    data, begin, end = b"".join(parts), len(b"".join(parts[:2])), len(b"".join(parts[:3]))
    for at in range(begin, end):
        broken = bytearray(data)
        broken[at] ^= 0x15
        found = list(warc.salvage(bytes(broken)))
        ids = [f["record_id"][12:-1] for f in found if not f["problem"]]
        assert [i for i in ids if i in "01345"] == list("01345"), at
        gaps = [f for f in found if f["problem"]]
        # A changed header field other than the length may pass, as no digest covers it.
        assert len(ids) == 6 or [(g["at"], g["at"] + g["n_bytes"]) for g in gaps] == [(begin, end)], (at, gaps)


def test_lost_and_foreign_bytes_are_logged():
    a, b, c, d = map(warc.member, records(4))
    junk, half = b"junk\x1f\x8b\x08\0 more", len(b) // 2
    found = list(warc.salvage(a + b[:half] + c + junk + d + d[:half]))
    places = [0, len(a), len(a) + half, len(a) + half + len(c)]
    places += [places[-1] + len(junk), places[-1] + len(junk) + len(d)]
    assert [(f["at"], f["problem"]) for f in found] == list(
        zip(places, [None, "damaged gzip member", None, "no record", None, "damaged gzip member"])
    )
    assert [f["n_bytes"] for f in found if f["problem"]] == [half, len(junk), half]


def test_one_member_for_the_whole_file_keeps_what_stands_before_damage():
    plain = b"".join(records(3_000))
    data = gzip.compress(plain)
    assert len(list(warc.salvage(data))) == 3_000
    found = list(warc.salvage(data[: len(data) // 2]))
    assert found[-1]["problem"] == "damaged gzip member" and 1_000 < len(found) < 2_000
    assert [f["record_id"] for f in found[:-1]] == [f"<urn:x-page:{i}>" for i in range(len(found) - 1)]
    assert list(warc.salvage(b"")) == [] and [f["n_bytes"] for f in warc.salvage(b"junk")] == [4]
