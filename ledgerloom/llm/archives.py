"""Web archives: legacy ARC files become WARC files.

An ARC file begins with a version block that names the fields of its header
lines. Each record has such a line, which ends with the declared length of what
follows. WARC records get the same content, with identifiers, timestamps, types
and digests made from it. Of equal payloads one is stored, the others revisit it.

All files are read and written by Spark, so they may lie in any file system it
knows. An archive is handled whole by one task, as its records cannot be found
from the middle; archives are therefore kept to a few megabytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize

BREAK = b"\r\n\r\n"
HEAD_SCHEMA = (
    "archive string, number int, record_id string, uri string, ip string, date string, mime string, "
    "http string, payload_bytes bigint, payload_digest string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, uri string, date string, refers_to string, http string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def write_archives(archives: DataFrame, column: str, path: str, ending: str) -> None:
    """Writes each row's bytes, closed by `ending`, as one gzip file below path."""
    rows = archives.select(F.col(column).cast("string"))
    rows.write.option("lineSep", ending).option("maxRecordsPerFile", 1).option("compression", "gzip").text(path)


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by lower-case name, and the content of each record but the version block.

    An archive that is damaged ends before the first header line that is cut off or declares no length."""
    at, fields = 0, None
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        line_end = content.find(b"\n", at)
        values = content[at:line_end].decode("utf-8", "replace").rstrip("\r").split(" ")
        if line_end < 0 or not values[-1].isdecimal():
            return
        at = line_end + 1
        body = content[at : at + int(values[-1])]
        at += len(body)
        if fields is None:  # filedesc: the last line of the version block has the names
            fields = [name.lower() for name in body.decode("ascii", "replace").partition("\n")[2].partition("\n")[0].split()]
            if fields[:1] != ["url"]:
                return
            continue
        if len(values) > len(fields):  # a URL with spaces
            extra = len(values) - len(fields)
            values = [" ".join(values[: extra + 1]), *values[extra + 1 :]]
        yield dict(zip(fields, values, strict=False)), body


def page_archive_rows(spark: SparkSession, path: str, page_id: Column) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of the records in the WARC files below path.

    page_id: which page a record holds, from the columns of WARC_SCHEMA; refers_to is the page whose payload a revisit repeats."""
    records = read_warc(spark, path, payload=False).withColumn("page_id", page_id)
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"))
    return records.join(responses, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("first_page").alias("refers_to")
    )


def split_http(uri: str, body: bytes) -> tuple[bytes, bytes]:
    """HTTP header and payload of a response; other content has no header."""
    if uri.lower().startswith(("http://", "https://")) and body.startswith(b"HTTP/"):
        head, _, payload = body.partition(BREAK)
        return head, payload
    return b"", body


def _timestamp(date: str) -> str:
    """2001-02-03T04:05:06Z from 20010203040506; missing digits are those of the first moment."""
    full = date[:14] + "00000101000000"[len(date[:14]) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def arc_heads(archives: DataFrame) -> DataFrame:
    """What WARC headers need of each record in archives (path, content); see HEAD_SCHEMA."""

    def heads(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for n, (fields, body) in enumerate(arc_records(unpacked(content.as_py()))):
                    http, payload = split_http(fields["url"], body)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path.rsplit('/', 1)[-1]}#{n}")
                    rows.append((
                        path, n, f"urn:uuid:{name}", fields["url"], fields["ip-address"], _timestamp(fields["archive-date"]),
                        fields["content-type"], http.decode("utf-8", "replace"), len(payload), digest(payload),
                    ))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names
                    )

    names = [part.split()[0] for part in HEAD_SCHEMA.split(", ")]
    types = [{"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}[part.split()[1]] for part in HEAD_SCHEMA.split(", ")]
    return archives.select("path", "content").mapInArrow(heads, HEAD_SCHEMA)


def warc_record(head: dict, body: bytes) -> bytes:
    """A record without its closing line breaks. head: a row of arc_heads with refers_to, _uri and _date."""
    http, payload = split_http(head["uri"], body)
    kind = "revisit" if head["refers_to"] else "response"
    block = (http + BREAK if http else b"") + (b"" if head["refers_to"] else payload)
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{head['record_id']}>", f"WARC-Target-URI: {head['uri']}",
        f"WARC-Date: {head['date']}", f"WARC-IP-Address: {head['ip']}", f"WARC-Payload-Digest: sha1:{head['payload_digest']}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
    ]
    if head["refers_to"]:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{head['refers_to']}>", f"WARC-Refers-To-Target-URI: {head['first_uri']}",
            f"WARC-Refers-To-Date: {head['first_date']}", f"Payload-Length: {head['payload_bytes']}",
        ]
    lines += [f"Content-Type: {'application/http; msgtype=response' if http else head['mime']}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + BREAK + block


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, first: Column | None = None, least: int = 0) -> None:
    """Writes a WARC file below warc_path for each ARC file below arc_path.

    Of records with equal payloads of at least `least` bytes, the one with the
    smallest `first` (a column over HEAD_SCHEMA; by default the date) is the
    response, and the others revisit it; null comes last. An archive without records gives a file
    with only a warcinfo record.
    """
    archives = spark.read.format("binaryFile").load(arc_path).select("path", "content")
    heads = materialize(arc_heads(archives), "archive-heads")
    first = F.col("date") if first is None else first
    order = F.struct(first.isNull().alias("missing"), first.alias("first"), "archive", "number")
    chosen = heads.where(F.col("payload_bytes") >= least).groupBy("payload_digest").agg(
        F.min(F.struct(order.alias("order"), "record_id", "uri", "date")).alias("one")
    )
    chosen = chosen.select(
        "payload_digest", F.col("one.record_id").alias("one_id"), F.col("one.uri").alias("first_uri"), F.col("one.date").alias("first_date")
    )
    known = heads.join(chosen, "payload_digest", "left").withColumn("refers_to", F.expr("nullif(one_id, record_id)"))
    columns = [c for c in known.columns if c not in ("archive", "http", "one_id")]
    of_archive = known.groupBy("archive").agg(F.collect_list(F.struct(*columns)).alias("heads"))  # as many as an archive holds

    def written(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for path, content, rows in zip(*batch.columns, strict=True):
                by_number = {row["number"]: row for row in rows.as_py() or []}
                info = f"software: ARC conversion\r\nisPartOf: {path.as_py().rsplit('/', 1)[-1]}".encode()
                start = (
                    f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, path.as_py())}>\r\n"
                    f"WARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: application/warc-fields\r\nContent-Length: {len(info)}"
                ).encode() + BREAK + info
                records = (warc_record(by_number[n], body) for n, (_, body) in enumerate(arc_records(unpacked(content.as_py()))))
                yield pa.RecordBatch.from_arrays([pa.array([BREAK.join([start, *records])], pa.binary())], ["content"])

    joined = archives.join(of_archive, F.col("path") == F.col("archive"), "left").select("path", "content", "heads")
    write_archives(joined.mapInArrow(written, "content binary"), "content", warc_path, BREAK.decode())


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, by lower-case name, and the block of each record."""
    at = 0
    while (start := content.find(b"WARC/", at)) >= 0:
        head_end = content.index(BREAK, start)
        lines = content[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        at = head_end + len(BREAK) + int(headers["content-length"])
        yield headers, content[head_end + len(BREAK) : at]


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The responses and revisits in the WARC files below path; see WARC_SCHEMA.

    payload_bytes and payload_digest are those of the full payload, for revisits
    too; the payload itself is null for them, and for all if not asked for.
    """

    def rows(content: bytes) -> Iterable[tuple]:
        for headers, block in warc_records(content):
            if headers["warc-type"] in ("response", "revisit"):
                http, body = split_http(headers["warc-target-uri"], block)
                original = headers.get("warc-refers-to")
                yield (
                    headers["warc-record-id"].strip("<>"), headers["warc-type"], headers["warc-target-uri"], headers["warc-date"],
                    original and original.strip("<>"), http.decode("utf-8", "replace"), int(headers.get("payload-length", len(body))),
                    headers["warc-payload-digest"].removeprefix("sha1:"), body if payload and not original else None,
                )

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for content in batch.column(0):
                found = list(rows(unpacked(content.as_py())))
                if found:
                    columns = zip(zip(*found, strict=True), types, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    names = [part.split()[0] for part in WARC_SCHEMA.split(", ")]
    types = [{"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[part.split()[1]] for part in WARC_SCHEMA.split(", ")]
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, WARC_SCHEMA)
