"""Converts legacy ARC web archives to WARC, and reads WARC archives.

Both formats are a sequence of records, each a header with the length of the
content behind it. Compressed archives are never split, so one task gets a
file's lines in order and holds one record at a time, however large the file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clipstat.llm.hot_keys import join_lookup
from clipstat.llm.storage import Workspace

#: The fields of an ARC record's header line, by the archive's version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "archive", "length"),
}
RECORD = pa.schema([*((c, pa.string()) for c in ("record_id", "type", "url", "ip", "date", "content_type")),
                    ("head", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("refers_to", pa.string()), ("truncated", pa.bool_())])
#: Content that is handed on at a time, in bytes.
BATCH_BYTES = 4_000_000


class _Archive:
    """An archive's content, by lines or by length. ``at`` counts the bytes read."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.rest, self.at = lines, None, 0

    def line(self) -> bytes | None:
        """The next line without its line feed; none at the end."""
        line, self.rest = (next(self.lines, None) if self.rest is None else self.rest), None
        self.at += 0 if line is None else len(line) + 1
        return line

    def content_line(self) -> bytes | None:
        """The next line that isn't blank."""
        while (line := self.line()) is not None and not line.strip():
            pass
        return line

    def read(self, length: int) -> bytes:
        """The next ``length`` bytes, or fewer at the end."""
        parts, size = [], 0
        while size < length and (line := self.line()) is not None:
            parts += line, b"\n"
            size += len(line) + 1
        data = b"".join(parts)
        if size > length + 1:  # the content ends within a line
            self.rest = data[length:-1]
            self.at -= len(self.rest) + 1
        return data[:length] if size >= length else data[:-1]  # the archive's last line has no line feed


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(content: bytes) -> tuple[bytes | None, bytes]:
    """An HTTP response's head, with the empty line that ends it, and its body; no head for other content."""
    if not content.startswith(b"HTTP/"):
        return None, content
    ends = [(at, len(end)) for end in (b"\r\n\r\n", b"\n\n") if (at := content.find(end)) >= 0]
    at, width = min(ends, default=(len(content), 0))
    return content[:at + width], content[at + width:]


def _iso_date(digits: str) -> str:
    """An ARC date, YYYYMMDDhhmmss or a beginning of it, as WARC writes it."""
    d = digits + "00000101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def arc_records(key: str, lines: Iterator[bytes]) -> Iterator[tuple]:
    """The records of an ARC archive. Its version block names the version, which decides the header's fields.

    ``key`` identifies the archive; with a record's place in it, it gives the
    record's id. Lines where a header should stand but doesn't are skipped. A
    URL may contain blanks.
    """
    archive, fields = _Archive(lines), ARC_FIELDS[b"1"]
    while True:
        at = archive.at
        if (line := archive.content_line()) is None:
            return
        if line.startswith(b"filedesc:") and line.split()[-1].isdigit():
            fields = ARC_FIELDS.get(archive.read(int(line.split()[-1]))[:1], fields)
            continue
        values = dict(zip(fields, line.rstrip(b"\r").rsplit(b" ", len(fields) - 1)))
        length, date = values.get("length", b""), values.get("date", b"")
        if not (length.isdigit() and date.isdigit() and 4 <= len(date) <= 14):
            continue
        content = archive.read(int(length))
        head, payload = _split_http(content)
        text = {k: v.decode("utf-8", "replace") for k, v in values.items()}
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}#{at}')}>"
        yield (name, "resource" if head is None else "response", text["url"], text["ip"], _iso_date(text["date"]),
               text["content_type"], head, payload, len(payload), payload_digest(payload), None,
               len(content) < int(length))


def warc_records(key: str, lines: Iterator[bytes]) -> Iterator[tuple]:
    """The records of a WARC archive. The digest of a payload that is there is computed, others are as noted."""
    archive = _Archive(lines)
    while (line := archive.content_line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.line()) is not None and line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        content = archive.read(int(fields.get("content-length", 0)))
        kind, (head, payload) = fields.get("warc-type"), _split_http(content)
        size, digest = len(payload), None
        if kind == "revisit":
            size = int(fields["warc-payload-length"]) if "warc-payload-length" in fields else None
            digest, payload = fields.get("warc-payload-digest", "").rpartition(":")[2] or None, None
        else:
            digest = payload_digest(payload)
        yield (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-ip-address"),
               fields.get("warc-date"), fields.get("warc-identified-payload-type"), head, payload, size, digest,
               fields.get("warc-refers-to"), "warc-truncated" in fields)


def _read(spark: SparkSession, path: str, parse) -> DataFrame:
    """The records of all archives below ``path``."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    split = F.col("_metadata.file_block_length") < F.col("_metadata.file_size")
    line = F.when(split, F.raise_error(F.lit("archives must be compressed (.gz), or Spark splits them")).cast("binary"))
    lines = lines.select(F.xxhash64("_metadata.file_path").alias("archive"),
                         line.otherwise(F.col("value").cast("binary")).alias("line"))

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        held, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(RECORD.names, r)) for r in held], RECORD)

        for key, own in groupby(numbered, lambda pair: pair[0]):
            for record in parse(str(key), (line for _, line in own)):
                held.append(record)
                size += 500 + len(record[7] or b"")
                if size > BATCH_BYTES:
                    yield batch()
                    held, size = [], 0
        yield batch()

    return lines.mapInArrow(records, from_arrow_schema(RECORD))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the compressed ARC archives (versions 1 and 2) below ``path``, with the ids that WARC needs.

    ``type`` is 'response' for content with an HTTP head and 'resource' for
    any other. A record cut off by the end of its archive is ``truncated``.
    """
    return _read(spark, path, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the compressed WARC archives below ``path``; the columns are those of ``read_arc``.

    A revisit has no payload; its digest and length are those of the record that it refers to.
    """
    return _read(spark, path, warc_records)


def write_warc(records: DataFrame, path: str, work: Workspace, latest: Column, least_bytes: int = 0) -> None:
    """Writes ``records`` as compressed WARC archives to the new folder ``path``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest ``latest`` is written whole; the others become revisits
    that refer to it. Revisits carry the length of the full payload in the
    extension field WARC-Payload-Length.
    """
    # Only ids and digests move to find the repeats; they are few against the payloads.
    known = work.table("known", records.select("record_id", "payload_digest", "payload_bytes", "url", "date",
                                               latest.alias("latest")))
    repeats = (known.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
               .agg(F.count("*").alias("n"), F.max(F.struct("latest", "record_id", "url", "date")).alias("whole"))
               .where("n > 1"))
    revisits = (join_lookup(known.select("record_id", "payload_digest"), work.table("repeats", repeats),
                            "payload_digest", "n").where("record_id <> whole.record_id").select("record_id", "whole"))
    rows = records.drop("refers_to").join(revisits, "record_id", "left")
    again = F.col("whole").isNotNull()
    none = F.lit("").cast("binary")
    head = F.coalesce("head", none)
    block = F.when(again, head).otherwise(F.concat(head, F.coalesce("payload", none)))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)  # null, and so left out, without a value
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.when(again, "revisit").otherwise(F.col("type"))),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.when(F.col("ip").rlike("[1-9]"), F.col("ip"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("WARC-Identified-Payload-Type", F.col("content_type")),
        F.when(F.col("truncated"), "WARC-Truncated: unspecified"),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        field("WARC-Refers-To", F.col("whole.record_id")), field("WARC-Refers-To-Target-URI", F.col("whole.url")),
        field("WARC-Refers-To-Date", F.col("whole.date")),
        F.when(again, field("WARC-Payload-Length", F.col("payload_bytes").cast("string"))),
        field("Content-Type", F.when(F.col("head").isNotNull(), "application/http; msgtype=response")
              .otherwise(F.col("content_type"))),
        field("Content-Length", F.octet_length(block).cast("string")))
    record = F.concat(header.cast("binary"), F.lit("\r\n\r\n").cast("binary"), block)
    (rows.select(record.cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
