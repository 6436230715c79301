"""Writing web archives (WARC) and reading them back in parallel by boundary-chain verification.

A WARC file is a plain sequence of records without an index, and a page may
itself contain text that looks like the start of a record. So a reader that
jumps into the middle of a file can't tell a record from its imitation. Here
each task searches a block for everything that looks like a record and notes where
a record there would end, which is where the next one must start, and so on until
the chain leaves the block. Pointer jumping over these (start, successor) pairs
from the start of each file then finds which starts are reached; whatever lies
inside a payload never is. Each round doubles the distance covered, so a file of a
million blocks takes twenty rounds.

Records with equal payloads are written once as ``response``; the others are
``revisit`` records that refer to it and carry only the HTTP headers.
"""

from __future__ import annotations

import base64
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import read_table, small_side
from shelfscope.llm.files import BLOCK_BYTES, file_blocks, open_file, passing_folder
from shelfscope.session import materialize

MAGIC = b"WARC/1."
END = b"\r\n\r\n"                                    # after a record's headers, and after its content
HEADER_BYTES = 1 << 16                               # read at a time; headers may be longer
PAGE_URI = "urn:page:"


def record_header(page_id: int, url: str | None, digest: str, payload_bytes: int, refers_to: int | None) -> bytes:
    """WARC and HTTP headers of a page; what follows them is the payload of a response and nothing for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:none")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE_URI}{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (payload_bytes if refers_to is None else 0)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URI}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + END + http.encode()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write ``(page_id, url, html)`` rows as WARC files into ``folder``, one record each.

    Of pages whose payloads are equal and at least ``min_revisit_bytes`` long the
    one with the largest ``page_id`` is the response. NULL html is an empty
    payload. The digests are grouped, never the pages.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    digests = materialize(rows.select("page_id", "digest", F.octet_length("payload").alias("size")))
    same = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = materialize(digests.join(same, "digest").where("page_id != first").select(F.col("page_id").alias("again"), F.unhex("digest").alias("payload_sha1"), "first").distinct())

    def records(batches):
        for batch in batches:
            found = []
            for page_id, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                head = record_header(page_id, url, base64.b32encode(bytes.fromhex(digest)).decode(), len(payload), first)
                found.append(head if first is not None else head + payload)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])

    # A revisit is two ids and a digest here, so even millions go to the pages; beyond that the pages are shuffled once.
    revisits = small_side(revisits, 2_000_000)
    joined = rows.join(revisits, (rows["page_id"] == revisits["again"]) & (F.unhex(rows["digest"]) == revisits["payload_sha1"]), "left").select("page_id", "url", "payload", "digest", "first")
    # Spark's text writer puts the bytes down as they are and ends each record as the format wants it.
    joined.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value")).write.option("lineSep", END.decode()).text(folder)


def parse_header(head: bytes) -> dict[str, str] | None:
    """Fields of a record's header block by lower-case name, or None if it isn't one."""
    lines = head.split(b"\r\n")
    if not re.fullmatch(rb"WARC/1\.\d", lines[0]):
        return None
    pairs = [line.partition(b":") for line in lines[1:]]
    if not all(colon for _, colon, _ in pairs):
        return None
    fields = {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}
    return fields if fields.get("content-length", "").isdecimal() else None


def read_header(file, at: int) -> bytes | None:
    """The header block at an offset, however long it is, or None if there can't be one.

    Reading on stops at the first line that isn't a header's, so text that only
    starts like a record is not read to the end of the file.
    """
    file.seek(at)
    head, line = bytearray(), 0
    while more := file.read(HEADER_BYTES):
        seen = max(0, len(head) - len(END) + 1)
        head += more
        stop = head.find(END, seen)
        if stop >= 0:
            return bytes(head[:stop])
        while (end := head.find(b"\r\n", max(line, seen))) >= 0:
            if not (re.fullmatch(rb"WARC/1\.\d", head[line:end]) if line == 0 else b":" in head[line:end]):
                return None
            line = end + 2
        if line == 0:
            return None
    return None


def candidates(blocks: DataFrame) -> DataFrame:
    """``(path, at, next)`` of everything in the blocks that could be a record.

    ``next`` is where the chain of records that starts there leaves the block.
    """
    def search(batches):
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(path) as file:
                    file.seek(start)
                    data = file.read(min(BLOCK_BYTES + HEADER_BYTES, size - start))
                    found, at = [], data.find(MAGIC)
                    while 0 <= at < BLOCK_BYTES:
                        stop = data.find(END, at, at + HEADER_BYTES)
                        head = data[at:stop] if stop >= 0 else read_header(file, start + at)
                        fields = parse_header(head) if head else None
                        if fields:
                            found.append((start + at, start + at + len(head) + len(END) + int(fields["content-length"]) + len(END)))
                        at = data.find(MAGIC, at + 1)
                leaves: dict[int, int] = {}
                for at, after in reversed(found):
                    leaves[at] = leaves.get(after, after)
                found = list(leaves.items())
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(found), pa.string()), *(pa.array([f[k] for f in found], pa.int64()) for k in (0, 1))],
                                                 names=["path", "at", "next"])
    return blocks.mapInArrow(search, "path string, at long, next long")


def reachable(starts: DataFrame) -> DataFrame:
    """Candidates ``(path, at, next)`` reached from offset 0 of their file, by pointer jumping.

    Before round k every candidate's ``jump`` leads 2**k records on, and the
    first 2**k records are known. Each round adds those that the known ones
    jump to and doubles the jumps.
    """
    jumps = materialize(starts.select("path", "at", F.col("next").alias("jump")))
    known = materialize(jumps.where("at = 0").select("path", "at"))
    n_known = known.count()
    while True:
        reached = known.join(jumps, ["path", "at"]).select("path", F.col("jump").alias("at")).join(jumps.select("path", "at"), ["path", "at"], "left_semi")
        known = materialize(known.unionByName(reached).distinct())
        now = known.count()
        if now == n_known:
            return starts.join(known, ["path", "at"], "left_semi")
        n_known = now
        onward = jumps.select("path", F.col("at").alias("jump"), F.col("jump").alias("further"))
        jumps = materialize(jumps.join(onward, ["path", "jump"], "left").select("path", "at", F.coalesce("further", "jump").alias("jump")))


def read_record(file, at: int) -> tuple[int, dict]:
    """The record at an offset, as a row of ``SCHEMA``, and the offset of the next one."""
    head = read_header(file, at)
    fields = parse_header(head)
    start, size = at + len(head) + len(END), int(fields["content-length"])
    file.seek(start)
    content = file.read(size)
    http, _, payload = content.partition(END) if "application/http" in fields.get("content-type", "") else (b"", b"", content)
    told = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    return start + size + len(END), {
        "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest"), "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": int(told[1]) if revisit and told else len(payload), "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the uncompressed WARC files in ``folder``.

    ``record_id``, ``record_type``, ``target_uri``, ``payload_digest``,
    ``refers_to``, ``payload_bytes`` (of the full payload, also for revisits)
    and ``payload`` (NULL for revisits). A file that doesn't start with a
    record gives no rows.
    """
    starts = materialize(candidates(file_blocks(spark, folder)))

    def load(batches):
        opened, file = None, None
        for batch in batches:
            for path, at, after in zip(*(c.to_pylist() for c in batch.columns)):
                if path != opened:
                    opened, file = path, open_file(path)
                while at < after:                    # the records of one block, each leading to the next
                    at, row = read_record(file, at)
                    yield pa.RecordBatch.from_pylist([row], schema=ARROW)

    # The offsets are tiny but stand for whole blocks: deal them out evenly, neighbours together.
    tasks = max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return reachable(starts).repartitionByRange(tasks, "path", "at").sortWithinPartitions("path", "at").mapInArrow(load, SCHEMA)


SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
ARROW = pa.schema([*((n, pa.string()) for n in ("record_id", "record_type", "target_uri", "payload_digest", "refers_to")), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list the records found."""
    page = lambda name: F.regexp_extract(name, rf"^<{PAGE_URI}(-?\d+)>$", 1)
    with passing_folder(spark, "archives") as target:
        write_archives(read_table(spark, folder, "pages"), target)
        return materialize(read_archives(spark, target).select(
            page("record_id").cast("long").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
            "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to").cast("long")).alias("refers_to")))
