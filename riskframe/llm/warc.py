"""Web archives (WARC 1.1): write pages as records, read them back, and salvage damaged files.

Archives are gzip files with one member per record. The reader checks every record; when
a check fails it looks for the next gzip member or version line that starts a valid
record, goes on from there, and reports the bytes in between as a quarantined gap. In a
member with several records, those around a bad one are kept.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.textscan import hand_over_texts
from riskframe.session import checkpoint_root, materialize

VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"
STEP = 1 << 16  # bytes of a gzip member that are handed over at a time
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
#: A gzip member without content. It may stand between records, where readers pass over it.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "file string, start long, end long, record_type string, page_id long, refers_to long, url string, payload_bytes long, payload_digest string, payload binary, problem string"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(kind: str, fields: dict[str, str], payload: bytes) -> bytes:
    """One record as a gzip member."""
    head = "".join(f"{k}: {v}\r\n" for k, v in {"WARC-Type": kind, **fields, "Content-Length": str(len(payload))}.items())
    return gzip.compress(VERSION + b"\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n", 1, mtime=0)


@dataclass
class Record:
    start: int
    end: int
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    problem: str | None = None


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The record whose version line starts at ``at``: fields, payload, end. Raises ValueError if a check fails."""
    if not re.match(rb"WARC/1\.[01]\r\n", data[at : at + 10]):
        raise ValueError("no version line")
    blank = data.find(b"\r\n\r\n", at)
    if blank < 0:
        raise ValueError("header without end")
    lines = data[at:blank].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    length = fields.get("content-length", "")
    if not length.isdigit():
        raise ValueError("no content length")
    end = blank + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("content length does not fit")
    payload = data[blank + 4 : end]
    stated = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") != "revisit" and stated.startswith("sha1:") and stated[5:] != payload_digest(payload):
        raise ValueError("payload digest does not fit")
    return fields, payload, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The gzip member at ``at``: its content as far as it can be read, where that ends, and what is wrong with it."""
    start, reader, parts = at, zlib.decompressobj(31), []
    try:
        while at < len(data) and not reader.eof:
            parts.append(reader.decompress(data[at : at + STEP]))
            at += STEP
    except zlib.error:
        return *_before_damage(data, start, at), "damaged gzip member"
    if not reader.eof:
        return b"".join(parts), len(data), "gzip member without end"
    return b"".join(parts), min(at, len(data)) - len(reader.unused_data), None


def _before_damage(data: bytes, start: int, step: int) -> tuple[bytes, int]:
    """Content of a member up to the byte that cannot be read, which lies in the step that starts at ``step``."""
    reader = zlib.decompressobj(31)
    parts = [reader.decompress(data[at : at + STEP]) for at in range(start, step, STEP)]
    at = step
    try:
        while at < len(data):
            parts.append(reader.decompress(data[at : at + 1]))
            at += 1
    except zlib.error:
        pass
    return b"".join(parts), at


def _member_records(content: bytes, start: int, end: int) -> tuple[list[Record], str | None]:
    """The valid records in a member's content, and what is wrong with the first bad one."""
    found, problem, at = [], None, 0
    while at < len(content):
        try:
            fields, payload, at = _parse(content, at)
            found.append(Record(start, end, fields, payload))
        except ValueError as error:
            problem = problem or str(error)
            following = VERSION_LINE.search(content, at + 1)
            at = following.start() if following else len(content)
    return found, problem


def read_records(data: bytes) -> Iterator[Record]:
    """All valid records of an archive, and one record with a ``problem`` for every gap between them.

    Gzip members and plain records may alternate. A member of which only some records are
    valid gives these and then a gap. Where a member's own check fails, its records count
    as valid only if there are several and their payload digest fits. An empty archive has
    no records.
    """
    at, gap, reason = 0, None, ""
    while at < len(data):
        found, problem, end = [], None, at + 1
        if data.startswith(MEMBER, at):
            content, end, damage = _member(data, at)
            found, problem = _member_records(content, at, end)
            if damage == "damaged gzip member":
                found = [r for r in found if "warc-payload-digest" in r.fields and r.fields.get("warc-type") != "revisit"] if len(found) > 1 else []
            problem = damage or problem
        else:
            try:
                fields, payload, end = _parse(data, at)
                found = [Record(at, end, fields, payload)]
            except ValueError as error:
                problem = str(error)
        if gap is not None and (found or not problem):
            yield Record(gap, at, problem=reason)
            gap = None
        yield from found
        if problem:
            if gap is None:
                gap, reason = at, problem
            following = START.search(data, end if found else at + 1)
            at = following.start() if following else len(data)
        else:
            at = end
    if gap is not None:
        yield Record(gap, len(data), problem=reason)


def record_id(page_id: int) -> str:
    """The page's number as a record id, which has to be a URI."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def page_of(record: str | None) -> int | None:
    """The page number in a record id of this module; None for other ids."""
    found = re.fullmatch(r"<urn:uuid:(00000000-0000-0000-[0-9a-f]{4}-[0-9a-f]{12})>", record or "")
    number = uuid.UUID(found[1]).int if found else None
    return number - (1 << 64) if number is not None and number >> 63 else number


def _page_record(page_id: int, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode()
    fields = {"WARC-Record-ID": record_id(page_id), "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is None:
        return write_record("response", fields, payload)
    fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to), "X-Payload-Length": str(len(payload))}
    return write_record("revisit", fields, b"")


def base32_sha1(text: Column) -> Column:
    """``payload_digest`` of a text column as a column expression: five hex digits make four of base 32."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(text), k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 2000) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in a new folder.

    Of the pages with the same payload of at least ``least_bytes`` bytes, the one with the
    largest page_id is a response and the others revisit it. NULL html is an empty
    payload; a NULL url is left out; white space in a url is percent-encoded.

    The files go through Spark's text sink, which writes a string's bytes as they are and
    commits whole files only, so a lost executor leaves no partial archive behind.
    """
    hand_over_texts(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.where(F.octet_length("html") >= least_bytes).select("page_id", base32_sha1(F.col("html")).alias("digest"))
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least <> refers_to")
    revisits = materialize(digests.join(groups, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct())

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "record": [
                    _page_record(p, u, h, None if pd.isna(r) else int(r), date)
                    for p, u, h, r in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"], strict=True)
                ]
            })

    joined = rows.join(revisits.withColumn("refers_to", F.col("refers_to").cast("string")), "page_id", "left").select("page_id", "url", "html", "refers_to")
    (
        joined.mapInPandas(records, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .option("maxRecordsPerFile", records_per_file)
        .text(folder)
    )


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records and quarantined gaps of the archives in a folder.

    A gap has a ``problem`` and its first and end byte, and no other values. For a
    revisit, length and digest are those of the payload that it refers to. Without
    ``with_payload`` payloads are checked but not returned.
    """
    names = [f.split()[0] for f in RECORD.split(", ")]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                found = []
                for r in read_records(bytes(data)):
                    get = r.fields.get
                    if r.problem:
                        found.append((path, r.start, r.end, *[None] * 7, r.problem))
                        continue
                    digest = get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(r.payload)
                    size = int(get("x-payload-length", len(r.payload)))
                    payload = r.payload if with_payload else None
                    found.append((path, r.start, r.end, get("warc-type"), page_of(get("warc-record-id")), page_of(get("warc-refers-to")), get("warc-target-uri"), size, digest, payload, None))
                yield pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInPandas(rows, RECORD)


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared checkpoint folder and read them back."""
    spark = pages.sparkSession
    folder = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(pages, folder, least_bytes)
    return read_archives(spark, folder, with_payload=False)
