"""Write pages as WARC archives and read archives back, damaged ones included.

**Writing.**  One gzip member per record, put into files by Spark's own text writer, so
task retries and lost executors leave no half-written archive behind.  Of pages with the
same payload one is stored as a ``response``; the others become ``revisit`` records that
refer to it.

**Reading.**  Each archive is read record by record.  Where a member or a record fails its
checks (gzip checksum, header, length, block digest), the reader searches for the next
place where a whole valid record starts, goes on from there and reports the bytes between
as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktspur.llm.tables import stored

VERSION_LINE = b"WARC/1.1\r\n"
MEMBER_START = b"\x1f\x8b\x08"
RECORD_START = re.compile(re.escape(MEMBER_START) + b"|WARC/")
PIECE = 1 << 14  # bytes of an archive that are unpacked at once
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("archive string, position long, record_type string, record_id string, refers_to string, "
                 "target_uri string, payload_digest string, payload_bytes long, payload binary, "
                 "gap_bytes long, problem string")


def plan_records(pages: DataFrame, html: str = "html", min_payload: int = 100) -> DataFrame:
    """``pages`` with payload_digest, payload_bytes, record_type and refers_to.

    Of pages with equal payloads of at least ``min_payload`` bytes the smallest page_id is
    the response and the rest revisit it.  Rows that repeat that page_id are responses too.
    A null payload counts as empty.  Pages without an id are all responses.  Only digests that
    occur on several pages are joined back, one row each, so a huge group of copies is never
    gathered.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.withColumns({"payload_digest": F.sha2(payload, 256), "payload_bytes": F.length(payload).cast("long")})
    first = (rows.filter((F.col("payload_bytes") >= min_payload) & F.col("page_id").isNotNull())
             .groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
             .filter("first_id < last_id").drop("last_id"))
    revisit = F.col("page_id") > F.col("first_id")
    return (rows.join(stored(first, "warc-first"), "payload_digest", "left")
            .withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"),
                          "refers_to": F.when(revisit, F.col("first_id"))})
            .drop("first_id"))


def _digest_field(data: bytes) -> str:
    return "sha256:" + base64.b32encode(hashlib.sha256(data).digest()).decode().rstrip("=")


def warc_record(page_id: int | None, url: str | None, html: str | None, payload_digest: str, payload_bytes: int,
                refers_to: int | None) -> bytes:
    """One uncompressed WARC record.  A revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else (html or "").encode())
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or ""),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Block-Digest": _digest_field(block),
        "WARC-Payload-Digest": f"sha-256:{payload_digest}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return VERSION_LINE + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = []
        for row in batch.to_pylist():
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = packer.compress(warc_record(**row)) + packer.flush()
            # The writer ends each row with a zero byte.  A member ends with one as well (the
            # top byte of its length) unless the record has 16 MB or more; readers skip that pad.
            members.append(member[:-1] if member[-1] == 0 else member)
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def write_archives(planned: DataFrame, folder: str, html: str = "html", records_per_file: int = 5000) -> None:
    """Write the rows of :func:`plan_records` (with ``url``) as gzipped WARC files under ``folder``."""
    columns = ["page_id", "url", F.col(html).alias("html"), "payload_digest", "payload_bytes", "refers_to"]
    (planned.select(*columns).mapInArrow(_members, "member binary")
     .select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder))


def _parse(data: bytes, start: int) -> tuple[dict | None, int, str]:
    """The record whose version line is at ``start``: its fields, where it ends, and the problem if it is bad."""
    head_end = data.find(b"\r\n\r\n", start)
    if not data.startswith(b"WARC/", start) or head_end < 0:
        return None, start, "no record header"
    fields = {}
    for line in data[start:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return None, start, "broken header line"
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdecimal():
        return None, start, "no content length"
    block_start = head_end + 4
    end = block_start + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return None, start, "record cut short"
    block = data[block_start:end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest != _digest_field(block):
        return None, start, "block digest differs"
    return fields | {"block": block}, end + 4, ""


def _record_row(fields: dict, with_payload: bool) -> dict:
    http, _, payload = fields["block"].partition(b"\r\n\r\n")
    told = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha-256:")
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
            "payload_digest": digest if revisit else hashlib.sha256(payload).hexdigest(),
            "payload_bytes": int(told[1]) if revisit and told else len(payload),
            "payload": payload if with_payload and not revisit else None}


def _unpack(data: bytes, start: int) -> tuple[bytes | None, int]:
    """The gzip member at ``start``, checksum verified, and the position after it."""
    unpacker, content, at = zlib.decompressobj(31), [], start
    while not unpacker.eof and at < len(data):  # in pieces: what follows the member is copied
        try:
            content.append(unpacker.decompress(data[at:at + PIECE]))
        except zlib.error:
            return None, start
        at = min(at + PIECE, len(data))
    return (b"".join(content), at - len(unpacker.unused_data)) if unpacker.eof else (None, start)


def salvage(data: bytes, with_payload: bool = True) -> Iterator[dict]:
    """The records of one archive, gzipped or plain, in order, and a row for each gap.

    A record row has its ``position``; a gap row has ``problem`` and ``gap_bytes`` as well.
    """
    at, lost_from, problem = 0, None, ""
    while at < len(data):
        if lost_from is None and data[at] == 0:  # pad between members
            at += 1
            continue
        records, end, why = [], at, "no member or version line"
        if data.startswith(MEMBER_START, at):
            content, end = _unpack(data, at)
            why = "broken member"
            inner = 0
            while content is not None and inner < len(content):
                fields, inner_end, why = _parse(content, inner)
                if fields is None:
                    records, end = [], at
                    break
                records.append(fields)
                inner = inner_end
        elif data.startswith(b"WARC/", at):
            fields, end, why = _parse(data, at)
            records = [fields] if fields else []
        if records:
            if lost_from is not None:
                yield {"position": lost_from, "gap_bytes": at - lost_from, "problem": problem}
                lost_from = None
            for fields in records:
                yield {"position": at} | _record_row(fields, with_payload)
            at = end
            continue
        if lost_from is None:
            lost_from, problem = at, why
        following = RECORD_START.search(data, at + 1)
        at = following.start() if following else len(data)
    if lost_from is not None:
        yield {"position": lost_from, "gap_bytes": len(data) - lost_from, "problem": problem}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records and quarantined gaps of the archives under ``folder``.

    A gap has ``problem`` and ``gap_bytes`` set and no record fields.  The memory that a task
    needs is that of one archive file.
    """
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(n, kinds[part.split()[1]]) for n, part in zip(names, RECORD_SCHEMA.split(", "))])
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                found, size = [], 0
                for row in salvage(content.as_py(), with_payload):
                    found.append(row | {"archive": path})
                    size += len(row.get("payload") or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(rows, RECORD_SCHEMA)
