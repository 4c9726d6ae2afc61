"""Web archives: one WARC transaction per page, and captures put together from such archives."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_bytes long, payload_digest string, payload binary, fields map<string,string>, complete boolean"
)


def write_archives(pages: DataFrame, path: str, revisit_from: int = 1000,
                   captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a request, a response and a metadata record for every row of ``pages`` below ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  Of pages with
    equal payloads of at least ``revisit_from`` bytes, the one with the largest page_id (then URL) is
    stored and the others are written as revisits of it.  A null html is an empty payload, a null url
    becomes ``urn:page:<page_id>``.  Every row is a capture of its own, also one
    that repeats another or has no page_id.

    Each file is a gzip stream of plain WARC/1.1 records, written by Spark's text writer to
    any file system that Spark reaches; a lost task writes its file again.
    """
    html = F.coalesce("html", F.lit(""))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("null"))
    rows = pages.select(
        page.alias("page"), "page_id", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).cast("long").alias("size"),
        F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), page)), r"[\s\p{Cntrl}]", "%20").alias("uri"),
    )
    rows = rows.withColumn("row_key", F.md5(F.concat_ws("|", F.col("page_id").isNull(), "page", "digest", "uri")))
    # What is stored is decided without the html, which then travels once, to the other rows of its key.
    narrow = rows.where(F.col("size") >= revisit_from).select("row_key", "digest", "page_id", "uri", "page")
    stored = narrow.groupBy("digest").agg(F.count("*").alias("copies"), F.max(F.struct("page_id", "uri", "page")).alias("stored"))
    decided = narrow.distinct().join(stored.where("copies > 1").drop("copies"), "digest").select(
        F.col("row_key").alias("key"), "stored",
        (F.col("page_id").eqNullSafe(F.col("stored.page_id")) & (F.col("uri") == F.col("stored.uri"))).alias("is_stored"))
    # Equal rows are numbered from 1; the first of them is the one that is stored.
    number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    rows = rows.join(decided, F.col("row_key") == F.col("key"), "left").withColumn("number", number).withColumn(
        "revisit", F.col("stored").isNotNull() & ~(F.col("is_stored") & (F.col("number") == 1)))

    own = [F.col(c) for c in ("page", "digest", "number", "uri")]
    response_id = _record_id("response", *own)
    common = [("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", F.col("uri"))]
    http_head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                         F.col("size"), F.lit(END))
    response = _record([
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", response_id), *common,
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(F.col("revisit"), _record_id(
            "response", F.col("stored.page"), F.col("digest"), F.lit(1), F.col("stored.uri")))),
        ("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
    ], F.concat(http_head, F.when(F.col("revisit"), "").otherwise(F.col("html"))))
    request = _record([
        ("WARC-Type", F.lit("request")), ("WARC-Record-ID", _record_id("request", *own)),
        ("WARC-Concurrent-To", response_id), *common, ("Content-Type", F.lit("application/http;msgtype=request")),
    ], F.concat(F.lit("GET "), F.col("uri"), F.lit(" HTTP/1.1\r\nConnection: close\r\n\r\n")))
    metadata = _record([
        ("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _record_id("metadata", *own)),
        ("WARC-Concurrent-To", response_id), *common, ("Content-Type", F.lit("application/warc-fields")),
    ], F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id"), F.lit("\r\n")), F.lit("")))
    # The text writer ends every row with the line feed that the last record still needs.
    transaction = F.concat(request, F.lit(END), response, F.lit(END), metadata, F.lit(END[:-1]))
    rows.select(transaction.alias("value")).write.option("compression", "gzip").text(path)


def _record_id(kind: str, page: Column, digest: Column, number: Column, uri: Column) -> Column:
    """A URN that every run derives alike from page, payload and URL, and the number among equal rows."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat_ws("|", F.lit(kind), page, digest, number.cast("string"), uri)), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the two line breaks that end it; headers whose value is null are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers]
    return F.concat(F.lit(VERSION), *lines, F.lit("Content-Length: "), F.octet_length(block), F.lit(END), block)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all gzip-compressed WARC/1.1 files below ``path``, one row each.

    ``payload`` is what follows the HTTP head; ``payload_bytes`` and ``payload_digest`` (hex SHA-1)
    are computed from it, or taken from the headers of a revisit, which stores none.  ``fields``
    holds the lines of a metadata record.  A record that its file cuts short has ``complete`` false.
    Without ``with_payload`` the payload column is null, so that pages don't leave their task.
    """
    pieces = spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Records()
        for batch in batches:
            found, size = [], 0
            for file, piece in zip(batch["file"].to_pylist(), batch["piece"].to_pylist()):
                for record in reader.feed(file, piece):
                    found.append(_parsed(*record, with_payload))
                    size += len(found[-1]["payload"] or b"")
                    if size > 16 << 20:
                        yield _batch(found)
                        found, size = [], 0
            yield _batch(found)
        yield _batch([_parsed(*x, with_payload) for x in reader.rest()])

    return pieces.mapInArrow(parse, RECORD_SCHEMA)


class _Records:
    """Puts records together again from the pieces between version lines.

    A payload may hold a version line of its own: a record goes on until it has its Content-Length.
    """

    def __init__(self) -> None:
        self.file: str | None = None
        self.parts: list[bytes] = []
        self.missing = 0

    def feed(self, file: str, piece: bytes) -> Iterator[tuple[bytes, bool]]:
        if file != self.file:
            yield from self.rest()
            self.file = file
            return  # what precedes the first version line
        if self.parts:
            piece = VERSION.encode() + piece
        else:
            head, _, _ = piece.partition(END.encode())
            self.missing = len(head) + len(END) + int(_headers(head).get("content-length", 0))
        self.parts.append(piece)
        self.missing -= len(piece)
        if self.missing <= 0:
            yield b"".join(self.parts), True
            self.parts = []

    def rest(self) -> Iterator[tuple[bytes, bool]]:
        if self.parts:
            yield b"".join(self.parts), False
            self.parts = []


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _parsed(record: bytes, complete: bool, with_payload: bool) -> dict:
    head, _, rest = record.partition(END.encode())
    headers = _headers(head)
    block = rest[: int(headers.get("content-length", 0))]
    kind = headers.get("warc-type")
    out = {
        "record_id": headers.get("warc-record-id"), "record_type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"), "complete": complete,
        "payload_bytes": None, "payload_digest": None, "payload": None, "fields": None,
    }
    if kind == "metadata":
        out["fields"] = list(_headers(block).items())
    elif kind == "revisit":
        http, _, _ = block.partition(END.encode())
        out["payload_bytes"] = int(_headers(http).get("content-length", 0))
        out["payload_digest"] = headers.get("warc-payload-digest", "").rpartition(":")[2].lower()
    elif kind == "response":
        _, _, payload = block.partition(END.encode())
        out["payload_bytes"], out["payload_digest"] = len(payload), hashlib.sha1(payload).hexdigest()
        out["payload"] = payload if with_payload else None
    return out


_ARROW = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ("fields", pa.map_(pa.string(), pa.string())), ("complete", pa.bool_()),
])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit, its requests and its metadata.

    Requests and metadata name the response they belong to in ``concurrent_to``.  Those whose
    response is missing still give a capture, with null response columns.  A record that was
    written twice counts once.
    """
    answers = records.where(F.col("record_type").isin("response", "revisit")).drop("concurrent_to", "fields")
    answers = answers.dropDuplicates(["record_id"])
    around = (
        records.where(F.col("record_type").isin("request", "metadata"))
        .groupBy(F.col("concurrent_to").alias("capture_id"))
        .agg(
            F.collect_set(F.when(F.col("record_type") == "request", F.struct("record_id", "target_uri"))).alias("requests"),
            F.collect_set(F.when(F.col("record_type") == "metadata", F.struct(
                "record_id", F.array_sort(F.map_entries("fields")).alias("fields")))).alias("metadata"),
        )
    )
    return (
        answers.join(around, F.col("record_id") == F.col("capture_id"), "full_outer")
        .withColumn("capture_id", F.coalesce("record_id", "capture_id")).drop("record_id")
    )


def page_captures(records: DataFrame) -> DataFrame:
    """The captures of archives by ``write_archives``, with the page_id of each and of the page it revisits."""
    page_id = F.expr("get(filter(get(metadata, 0).fields, x -> x.key = 'page-id'), 0).value").cast("long")
    captures = assemble_captures(records).withColumn("page_id", page_id)
    stored = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("stored_id"), F.col("page_id").alias("refers_to_page"))
    return captures.join(stored, F.col("refers_to") == F.col("stored_id"), "left").drop("stored_id")
