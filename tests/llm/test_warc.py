"""Tests for WARC round trips and best-effort parsing of third-party or corrupt archives."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_rows, make_df, shared_tables_path
from throngmeter.llm import sql
from throngmeter.llm.warc import (
    assemble_captures,
    page_report,
    read_records,
    run_warc_round_trip,
    write_archives,
)
from throngmeter.schemas import LONG, TEXT, schema


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, schema(page_id=LONG, url=TEXT, html=TEXT)).repartition(2)
    )


def make_warc_record(record_type, record_id, block=b"", *concurrent_ids):
    """Build a synthetic WARC record that mimics a third-party crawler's output."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    lines += [] if record_type == "metadata" else ["Content-Type: application/http"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_job_matches_reference_sql(spark):
    data_dir = shared_tables_path("sf0.01")
    assert_rows(
        run_warc_round_trip(spark, data_dir).drop("url", "request_line"),
        run_corpus_sql(data_dir, sql.ARCHIVED_PAGES),
    )


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    large_spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    nested_warc = make_warc_record("response", "inner", b"\x00\r\n\r\n").decode()
    html_by_id = {
        1: large,
        2: large,
        10: large,
        None: large,
        3: small,
        4: small,
        5: None,
        6: nested_warc,
        -7: "long" * 3**14,
    }
    rows = [
        (page_id, f"https://example.org/{page_id}?q#top", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [rows[0], (8, None, ""), (9, "http://example.org/a b\r\nWARC-Type: x", "")]
    write_archives(pages(large_spark, rows), str(tmp_path / "out"), pages_per_file=3)
    assert gzip.decompress((tmp_path / "out/00000003.warc.gz").read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: req"
    )

    captures_df = assemble_captures(read_records(large_spark, str(tmp_path / "out")))
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    record_info = {
        page_id: ("revisit", 10) if page_id in (1, 2, None) else ("response", None)
        for page_id in payloads
    }
    expected = [
        (key, len(data), hashlib.sha1(data).hexdigest(), *record_info[key])
        for key, data in payloads.items()
    ]
    report = {row.page_id: row for row in page_report(captures_df).collect()}
    assert_rows([row[:5] for row in report.values()], expected)
    assert (report[8].url, report[9].url) == (
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
    )
    assert report[1].request_line == "GET /1?q HTTP/1.1"
    actual_payloads = [
        bytes((row.original or row).response.payload) for row in captures_df.collect()
    ]
    assert sorted(actual_payloads) == sorted(payloads.values())


def test_links_concurrent_records_across_files_in_both_directions(spark, tmp_path):
    plain_records = [
        make_warc_record("response", "a", b"HTTP/1.0 200 OK\n\n\xff\n\n", "a-request"),
        make_warc_record("response", "alone"),
    ]
    gzip_records = [
        make_warc_record("request", "a-request", b"GET /a HTTP/1.1\r\n\r\n"),
        make_warc_record("metadata", "by-request", b"", "a-request"),
        make_warc_record("metadata", "by-both", b"", "a", "a-request"),
        make_warc_record("metadata", "stray", b"", "missing"),
        make_warc_record("warcinfo", "info"),
        plain_records[1],
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    linked, standalone = (
        assemble_captures(read_records(spark, str(tmp_path)))
        .orderBy("record_id")
        .collect()
    )
    assert (linked.request.http_head, bytes(linked.response.payload)) == (
        "GET /a HTTP/1.1",
        b"\xff\n\n",
    )
    assert [record.record_id for record in linked.metadata] == [
        "<by-both>",
        "<by-request>",
    ]
    assert (standalone.request, standalone.metadata, standalone.original) == (
        None,
        [],
        None,
    )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # These archives are corrupted on purpose.
    valid = make_warc_record("response", "good", b"HTTP/1.1 200 OK\r\n\r\nbody")
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\r\nContent-Length: many\r\n\r\njunk\r\n" + valid + valid[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid) + gzip.compress(valid)[:-20]
    )
    records = read_records(spark, str(tmp_path)).orderBy("file", "offset").collect()
    assert [row.record_type for row in records] == [
        "damaged",
        "response",
        "damaged",
        "response",
        "damaged",
    ]


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_archives(pages(spark, []), output_dir)
    assert assemble_captures(read_records(spark, output_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), output_dir)
