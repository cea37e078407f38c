"""Write web captures as WARC archives, read them back and assemble the transactions.

A capture is a response (or a revisit that refers to an earlier response), its
request and its metadata. The records lie apart in the archives, in any order
and file, and name each other in their WARC-Concurrent-To headers; joining on
these identifiers brings each capture together in one nested row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
RECORD = "record_id string, type string, concurrent_to array<string>, headers map<string,string>, block binary"
_FIELDS = pa.schema(
    [("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.list_(pa.string()))]
    + [("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())]
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as WARC digests are written."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_captures(pages: DataFrame, id_col: str, url_col: str, body_col: str, min_bytes: int = 0) -> DataFrame:
    """Decide which captures are stored whole.

    Of captures with equal payloads of at least ``min_bytes``, the one with the
    largest id is the response and the others revisit it. Returns ``id``,
    ``url``, ``body``, ``bytes``, ``digest`` and ``refers_to`` (NULL for responses).
    """
    payload = F.coalesce(F.col(body_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("body"))
    rows = rows.withColumns(
        {"bytes": F.octet_length("body").cast("long"), "digest": base32_sha1(F.col("body").cast("binary"))}
    )
    stored = (
        rows.where(F.col("bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    other = (F.col("bytes") >= min_bytes) & (F.col("stored_id") != F.col("id"))
    return rows.join(stored, "digest", "left").select(
        "id", "url", "body", "bytes", "digest", F.when(other, F.col("stored_id")).alias("refers_to")
    )


def write_archives(
    captures: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", file_records: int = 6000
) -> None:
    """Write the captures of ``plan_captures`` as gzip-compressed WARC 1.1 files under ``path``.

    Each capture gives a request, a response or revisit, and a metadata record
    with the size of its full payload; a file holds ``file_records`` at most. Line breaks in a URL are written as %0D
    and %0A, since a header is one line; a NULL URL is about:blank.
    """
    url = F.coalesce(F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit("about:blank"))
    main = record_urn(F.col("id"), "response")

    def record(kind: Column, record_id: Column, block: Column, *headers: Column, content_type: str) -> Column:
        lines = [
            F.lit("WARC/1.1"),
            F.concat(F.lit("WARC-Type: "), kind),
            F.concat(F.lit("WARC-Record-ID: "), record_id),
            F.lit(f"WARC-Date: {date}"),
            F.concat(F.lit("WARC-Target-URI: "), url),
            F.lit(f"Content-Type: {content_type}"),
            *headers,
            F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        ]
        return F.concat(F.concat_ws(CRLF, *lines), F.lit(2 * CRLF), block)

    together = F.concat(F.lit("WARC-Concurrent-To: "), main)
    revisit = F.col("refers_to").isNotNull()
    http = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{2 * CRLF}")
    request = record(
        F.lit("request"),
        record_urn(F.col("id"), "request"),
        F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{2 * CRLF}")),
        together,
        content_type="application/http; msgtype=request",
    )
    response = record(
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        main,
        F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("body"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        # concat_ws leaves these out for a response, where they are NULL.
        F.concat(F.lit("WARC-Refers-To: "), record_urn(F.col("refers_to"), "response")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        content_type="application/http; msgtype=response",
    )
    metadata = record(
        F.lit("metadata"),
        record_urn(F.col("id"), "metadata"),
        F.concat(F.lit("payloadBytes: "), F.col("bytes"), F.lit(CRLF)),
        together,
        content_type="application/warc-fields",
    )
    # A record ends with two line breaks, so they serve as the text sink's separator.
    records = captures.select(F.explode(F.array(request, response, metadata)).alias("value"))
    sink = records.write.option("lineSep", 2 * CRLF).option("maxRecordsPerFile", file_records)
    sink.option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, one row each.

    Files may be plain or gzip-compressed, as a whole or record by record. Each
    is read whole by one task, so archives should stay near the customary 1 GB
    or below. ``headers`` has the last value of a repeated header, with names in
    lower case; ``concurrent_to`` has all its values.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).where("length > 0")
    return files.select("content").mapInArrow(_parsed, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``request`` and ``metadata``.

    Requests and metadata belong to the response or revisit that they name in
    WARC-Concurrent-To. Where a capture has several of a kind, the one with the
    smallest record id is taken; where it has none, the field is NULL. Records
    that name no existing capture are left out, and repeated records count once.
    """
    fields = F.struct("record_id", "type", "headers", "block")
    captures = (
        records.where(F.col("type").isin("response", "revisit"))
        .groupBy(F.col("record_id").alias("capture_id"))
        .agg(F.min_by(fields, "type").alias("response"))
    )
    for kind in ("request", "metadata"):
        part = (
            records.where(F.col("type") == kind)
            .select(F.explode("concurrent_to").alias("capture_id"), "record_id", fields.alias("record"))
            .groupBy("capture_id")
            .agg(F.min_by("record", "record_id").alias(kind))
        )
        captures = captures.join(part, "capture_id", "left")
    return captures


def payload(block: Column) -> Column:
    """The body of an HTTP message: what follows the first empty line."""
    head = F.substring_index(block.cast("string"), 2 * CRLF, 1)
    return F.substring(block, F.octet_length(head) + F.lit(len(2 * CRLF) + 1), F.octet_length(block))


def record_urn(id_col: Column, kind: str) -> Column:
    """The record id of a capture's response, request or metadata; NULL for a NULL id."""
    return F.concat(F.lit(f"<urn:x-capture:{kind}:"), id_col.cast("string"), F.lit(">"))


def capture_of(urn: Column) -> Column:
    """The capture's id in a record id; NULL for a NULL one."""
    return F.regexp_extract(urn, r":(-?\d+)>$", 1).cast("long")


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for row in parse_records(content.as_py()):
                rows.append(row)
                held += len(row[-1])
                if held > 8 << 20 or len(rows) >= 5000:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)


def parse_records(content: bytes) -> Iterator[tuple[str, str, list[str], list[tuple[str, str]], bytes]]:
    """The records of one archive; blocks are cut by Content-Length, whatever they hold."""
    import gzip
    import io

    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the line breaks between records
        headers: dict[str, str] = {}
        together: list[str] = []
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
            if name.strip().lower() == "warc-concurrent-to":
                together.append(value.strip())
        block = stream.read(int(headers.get("content-length", 0)))
        yield headers.get("warc-record-id", ""), headers.get("warc-type", ""), together, list(headers.items()), block
