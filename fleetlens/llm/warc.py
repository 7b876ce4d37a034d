"""Web archives: write pages as WARC records, and read archives back even where they are damaged.

**Writing.**  Each page becomes one record in a gzip member of its own.  Of pages with equal content, the one with the
smallest id is stored as ``response``; the others are ``revisit`` records that name it and carry no content.

**Reading.**  Every record is checked: gzip checksum, header, length and digests.  After a failed check the reader
searches for the next gzip member or version line that begins a sound record and goes on there.  The bytes between are
returned as a gap, with their place and what was wrong, so that nothing is lost without notice.

A null text counts as empty.  Of pages without an id, those with content that a page with an id has are revisits, and
the others are responses.  Rows that repeat an id together with the content are responses both.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import join_groups, read_table, ship_workers
from fleetlens.session import materialize, work_dir

FILE_BYTES = 32 << 20  # about the size of an archive file
LONGEST_HEADER = 64 << 10
STEP = 16 << 10  # a member is unpacked in steps, to keep what stands before damage
BATCH_BYTES = 8 << 20

PAGE_ID = "urn:x-page:"
START = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]|WARC/\d\.\d\r?\n")

FOUND = pa.schema([
    ("file", pa.string()), ("at", pa.int64()), ("within", pa.int64()), ("n_bytes", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


# Writing


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The WARC record of a page; with ``refers_to``, a revisit of that page."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # A line break would end the header line.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archive files under ``folder``.

    Pages with equal content of fewer than ``revisit_from`` bytes are stored in full each.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (value.as_py() for value in row)
                held.append(member(record(page_id, url, html, refers_to, date)))
                n += len(held[-1])
                if n >= FILE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], names=["value"])
                    held, n = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], names=["value"])

    ship_workers()
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html")).withColumn(
        "content", F.sha2("html", 256)
    )
    repeated = (
        pages.where(F.length("html") >= revisit_from).groupBy("content")
        .agg(F.count("*").alias("n"), F.min("page_id").alias("first_id")).where("n > 1")
    )
    marked = join_groups(pages, materialize(repeated), "content").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    )
    # Spark's text writer stores strings as they are and commits whole files only.  What it puts after a file's one row
    # is a zero byte, which gzip readers skip as padding.
    marked.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).option(
        "lineSep", "\0"
    ).text(folder)


# Reading


def unpack(data: bytes, at: int) -> tuple[bytes, int | None]:
    """What the gzip member at ``at`` holds, and where it ends; if it is damaged, what stands before that, and None."""
    unpacker, found, view = zlib.decompressobj(31), [], memoryview(data)
    try:
        for start in range(at, len(data), STEP):
            found.append(unpacker.decompress(view[start : start + STEP]))
            if unpacker.eof:
                return b"".join(found), min(start + STEP, len(data)) - len(unpacker.unused_data)
    except zlib.error:
        pass
    return b"".join(found), None


def agrees(digest: str | None, data: bytes) -> bool:
    """Whether a digest field such as ``sha1:...`` fits; one that is missing or of an unknown kind does."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() not in ("md5", "sha1", "sha256"):
        return True
    found = hashlib.new(algorithm.lower(), data)
    return value.upper() in (found.hexdigest().upper(), base64.b32encode(found.digest()).decode())


def read_fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(data: bytes, at: int) -> tuple[dict | None, int | None, str | None]:
    """The record that begins at ``at``, where it ends if that is known, and what is wrong with it."""
    head_end = data.find(b"\r\n\r\n", at, at + LONGEST_HEADER)
    if head_end < 0:
        return None, None, "header without end"
    fields = read_fields(data[at:head_end])
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", length):
        return None, None, "no length"
    begin, end = head_end + 4, head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None, None, "cut off" if end + 4 > len(data) else "wrong length"
    if not fields.get("warc-record-id") or not fields.get("warc-type"):
        return None, end + 4, "no id or type"
    block = data[begin:end]
    if not agrees(fields.get("warc-block-digest"), block):
        return None, end + 4, "wrong block digest"

    payload, size = block, len(block)
    kind = fields.get("warc-type")
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":  # the header is that of the full content
            stated = read_fields(head).get("content-length", "")
            payload, size = None, int(stated) if re.fullmatch("[0-9]{1,15}", stated) else None
    elif kind == "revisit":
        payload, size = None, None
    digest = fields.get("warc-payload-digest")
    if payload is not None and kind != "revisit" and not agrees(digest, payload):
        return None, end + 4, "wrong payload digest"
    found = {
        "n_bytes": end + 4 - at, "record_type": kind, "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest or (payload is not None and f"sha1:{sha1(payload)}") or None,
        "payload_bytes": size, "payload": payload,
    }
    return found, end + 4, None


def salvage(data: bytes) -> Iterator[dict]:
    """Sound records of an archive file and the gaps between them (``problem``), in order.

    ``at`` is a place in the file; ``within``, one in what the gzip member there holds.
    """
    at, lost, problem = 0, None, None
    while at < len(data):
        start = START.search(data, at)
        begin = start.start() if start else len(data)
        if lost is None and data[at:begin].strip(b"\0\r\n"):
            lost, problem = at, "no record"
        if not start:
            break
        if data[begin] == 0x1F:
            content, end = unpack(data, begin)
            inside = [{**found, "at": begin, "within": found["at"]} for found in salvage(content)]
            sound = end is not None and (not content or any(not found["problem"] for found in inside))
            wrong = "damaged gzip member" if end is None else "no record in gzip member"
            if not sound:  # whole records before the damage have passed their own checks
                inside = [found for found in inside if not found["problem"]]
        else:
            found, end, wrong = read_record(data, begin)
            sound = found is not None
            inside = [{**found, "at": begin, "within": 0, "problem": None}] if sound else []
        if sound and lost is not None:
            yield {"at": lost, "within": 0, "n_bytes": begin - lost, "problem": problem}
            lost = None
        yield from inside
        if not sound and lost is None:
            lost, problem = begin, wrong
        at = end or begin + 1
    if lost is not None:
        yield {"at": lost, "within": 0, "n_bytes": len(data) - lost, "problem": problem}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record and each gap in the archive files of ``folder``, gzipped or plain.

    Gaps have a ``problem``.  Without ``payloads``, contents are checked but not returned.  A file is read as a whole, so
    its size should be well below a task's memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, n = [], 0
                for found in salvage(content.as_py()):
                    if not payloads:
                        found["payload"] = None
                    rows.append({**found, "file": file.as_py()})
                    n += 500 + len(found.get("payload") or b"")
                    if n > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=FOUND)
                        rows, n = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=FOUND)

    ship_workers()
    schema = "file string, at long, within long, n_bytes long, problem string, record_type string, record_id string, " \
        "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, schema)


def page_index(archives: DataFrame) -> DataFrame:
    """Which record holds each page of archives made by ``write_archives``."""
    page = lambda column: F.regexp_extract(column, f"{PAGE_ID}(-?[0-9]+)", 1).try_cast("long")
    return archives.where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, storing equal content once, and return the index read back from the archives."""
    archives = work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return page_index(read_archives(spark, archives, payloads=False))
