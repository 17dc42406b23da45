"""Read and write web archives (WARC 1.1, ISO 28500), and assemble their records into captures.

Each fetch produces a request, a response or revisit, and a metadata record. These reference each other through
``WARC-Concurrent-To`` and may be in different files. Joining on the record IDs combines them into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from throngmeter.llm.binary_files import read_files, write_records
from throngmeter.llm.corpus import read_corpus_table
from throngmeter.llm.joins import broadcast_or_salted_join
from throngmeter.sources.scratch import materialize, new_work_folder

CRLF = "\r\n"
#: Record types that represent a capture; other types hold supporting data.
CAPTURE_TYPES = ("response", "revisit", "resource")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _concat_strings(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def _record_id(record_type: str, capture_name: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same records."""
    digest = F.md5(_concat_strings(record_type, capture_name))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(headers: dict[str, Column | str], block: Column) -> Column:
    """Format a WARC record without its two trailing CRLFs, omitting null headers."""
    lines = [
        _concat_strings(f"{name}: ", value)
        for name, value in (headers | {"Content-Length": F.octet_length(block)}).items()
    ]
    return F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), block)


def _format_capture_records(date: str) -> Column:
    """Format the request, response (or revisit) and metadata records for a page."""
    url = F.col("url")
    capture_name = F.col("capture.name")
    original_name = F.col("original.name")
    is_revisit = F.coalesce(original_name != capture_name, F.lit(False))
    common_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    size = F.octet_length("html")
    http_head = _concat_strings(
        f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: ",
        size,
        CRLF * 2,
    )
    response_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        **common_headers,
        "WARC-Refers-To": F.when(is_revisit, _record_id("response", original_name)),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Payload-Digest": _concat_strings("sha1:", F.col("digest")),
        "Content-Type": "application/http; msgtype=response",
    }

    def format_related_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(record_type, capture_name),
            **common_headers,
        }
        return _format_record(
            headers
            | {"WARC-Concurrent-To": F.col("record_id"), "Content-Type": content_type},
            block,
        )

    host, path = (
        F.regexp_extract(url, "^[^:/?#]+://([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = _concat_strings("GET /", path, f" HTTP/1.1{CRLF}Host: ", host, CRLF * 2)
    metadata = F.coalesce(
        _concat_strings("page-id: ", F.col("capture.page_id"), CRLF), F.lit("")
    )
    return F.concat_ws(
        CRLF * 2,
        format_related_record("request", "application/http; msgtype=request", request),
        _format_record(
            response_headers,
            F.when(is_revisit, http_head).otherwise(F.concat(http_head, "html")),
        ),
        format_related_record("metadata", "application/warc-fields", metadata),
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    pages_per_file: int = 10_000,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row as a capture to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the largest ``page_id`` is
    stored and the rest become revisit records. A non-null ``page_id`` is written to the metadata record. A null
    ``html`` becomes an empty payload, a null or empty ``url`` becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Duplicate rows get the same record IDs.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    page_id = F.col("page_id").cast("bigint").alias("page_id")
    capture_name = F.to_json(F.struct("page_id", "url", "digest")).alias("name")
    captures = pages.select(
        page_id, url.alias("url"), html.alias("html"), F.sha1(html).alias("digest")
    ).select(
        F.struct("page_id", capture_name).alias("capture"), "url", "html", "digest"
    )
    by_digest = captures.where(F.octet_length("html") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.max("capture").alias("original"), F.count("*").alias("count")
    ).where("count > 1")
    with_originals = broadcast_or_salted_join(
        captures, materialize(duplicates.drop("count")), ["digest"], "capture", "left"
    )
    with_ids = with_originals.withColumn(
        "record_id", _record_id("response", F.col("capture.name"))
    )
    write_records(
        with_ids.select(_format_capture_records(date).alias("value")),
        output_dir,
        ".warc.gz",
        CRLF * 2,
        pages_per_file,
    )


def _read_record(stream: BinaryIO, payloads: bool) -> dict:
    """Parse one record from a stream positioned just after its version line."""
    headers, concurrent_to = {}, []
    while line := stream.readline().decode(errors="replace").rstrip():
        name, _, value = line.partition(":")
        headers[name := name.lower()] = value.strip()
        if name == "warc-concurrent-to":
            concurrent_to.append(headers[name])
    chunks = []
    remaining_bytes = int(headers["content-length"])
    while remaining_bytes > 0 and (
        chunk := stream.read(min(remaining_bytes, BATCH_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise ValueError("the record is not as long as it says")
    http_head = None
    payload = b"".join(chunks)
    record_type = headers["warc-type"].lower()
    if headers.get("content-type", "").startswith("application/http"):
        line_ending = (
            b"\r\n" if payload[: payload.find(b"\n")].endswith(b"\r") else b"\n"
        )
        http_head, _, payload = payload.partition(line_ending * 2)
    return {
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "concurrent_to": concurrent_to,
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "http_head": None if http_head is None else http_head.decode(errors="replace"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload": payload if payloads or record_type not in CAPTURE_TYPES else None,
    }


def _read_archive(content: bytes, payloads: bool) -> Iterator[dict]:
    stream, offset = io.BytesIO(content), 0
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                offset = stream.tell() - len(line)
                try:
                    yield _read_record(stream, payloads) | {"offset": offset}
                except (KeyError, ValueError):
                    yield {"record_type": "damaged", "offset": offset}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"record_type": "damaged", "offset": offset}


def read_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``input_dir`` into a DataFrame with ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are computed from the bytes read. If ``payloads`` is false, page
    payloads are then discarded. A record that is truncated or lacks a required header yields a row of type
    ``damaged``, and parsing resumes at the next record. Each task holds one raw file in memory and decompresses it
    as it reads.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                rows = []
                for record in _read_archive(content.as_py(), payloads):
                    if rows and record["offset"] - rows[0]["offset"] > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows = []
                    rows.append(record | {"file": file})
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return read_files(spark, input_dir, "*.{warc,warc.gz}").mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def _related_records(records: DataFrame) -> DataFrame:
    """Return the ``request`` and ``metadata`` records associated with each ``record_id``."""
    is_request = F.col("record_type") == "request"
    content = F.struct("record_id", "date", "http_head", "payload").alias("content")
    related = records.where(is_request | (F.col("record_type") == "metadata"))
    related = related.select("record_id", "record_type", "concurrent_to", content)
    references = records.select(
        F.col("record_id").alias("mate"), F.explode("concurrent_to").alias("record_id")
    )
    outgoing_links = related.select(
        F.explode("concurrent_to").alias("mate"), "record_type", "content"
    )
    incoming_links = related.join(references, "record_id").select(
        outgoing_links.columns
    )
    direct_links = outgoing_links.union(materialize(incoming_links))
    requests = direct_links.where(is_request).select(
        F.col("content.record_id").alias("request"), "mate"
    )
    indirect_links = (
        direct_links.where(~is_request)
        .withColumnRenamed("mate", "request")
        .join(requests, "request")
    )
    return (
        direct_links.union(indirect_links.select(direct_links.columns))
        .groupBy(F.col("mate").alias("record_id"))
        .agg(
            F.min(F.when(is_request, F.col("content"))).alias("request"),
            F.sort_array(
                F.array_distinct(F.collect_list(F.when(~is_request, F.col("content"))))
            ).alias("metadata"),
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join WARC records into one row per capture, deduplicating by record ID.

    The output columns are ``record_id``, ``url``, ``date``, ``request``, ``response``, ``metadata`` and ``original``.
    References are followed in both directions, and metadata may reference the request instead of the response.
    A capture without related records has a null ``request`` and empty ``metadata``. If there are several requests,
    the one with the smallest ID is used. Request and metadata records without a capture are dropped.
    For a revisit, ``original`` holds the ``response`` and ``metadata`` of the referenced capture, if present.
    """
    records = materialize(records)
    response_columns = [
        "file",
        "offset",
        "record_type",
        "refers_to",
        "http_head",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    captures = materialize(
        records.where(F.col("record_type").isin(*CAPTURE_TYPES))
        .groupBy("record_id")
        .agg(
            F.min(
                F.struct(F.struct(*response_columns).alias("response"), "url", "date")
            ).alias("first")
        )
        .join(_related_records(records), "record_id", "left")
        .withColumn("metadata", F.coalesce("metadata", F.array()))
        .select(
            "record_id",
            "first.url",
            "first.date",
            "request",
            "first.response",
            "metadata",
        )
    )
    revisits = captures.withColumn("refers_to", F.col("response.refers_to")).where(
        F.isnotnull("refers_to")
    )
    candidates = captures.select(
        F.col("record_id").alias("refers_to"),
        F.struct("response", "metadata").alias("original"),
    )
    originals = materialize(
        candidates.join(
            revisits.select("refers_to").distinct(), "refers_to", "left_semi"
        )
    )
    resolved = broadcast_or_salted_join(
        revisits, originals, ["refers_to"], "record_id", "left"
    ).drop("refers_to")
    return captures.where(F.isnull("response.refers_to")).unionByName(
        resolved, allowMissingColumns=True
    )


def _page_id(metadata_column: str) -> Column:
    return F.regexp_extract(
        F.get(metadata_column, 0).payload.cast("string"), r"page-id: (-?\d+)", 1
    ).try_cast("bigint")


def page_report(captures: DataFrame) -> DataFrame:
    """Report each page's payload and, for revisits, the original page. Expects captures from :func:`write_archives`."""
    stored_response = F.coalesce("original.response", "response")
    return captures.select(
        _page_id("metadata").alias("page_id"),
        stored_response.payload_bytes.alias("payload_bytes"),
        stored_response.payload_digest.alias("payload_digest"),
        "response.record_type",
        _page_id("original.metadata").alias("refers_to"),
        "url",
        F.substring_index("request.http_head", CRLF, 1).alias("request_line"),
    )


def run_warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back as captures, and return the page report."""
    archive_dir = new_work_folder(spark, "archives")
    write_archives(read_corpus_table(spark, corpus_dir, "pages"), archive_dir)
    return page_report(
        assemble_captures(read_records(spark, archive_dir, payloads=False))
    )
