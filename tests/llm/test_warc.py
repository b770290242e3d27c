from __future__ import annotations

import gzip
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from moodtide.llm import jobs
from moodtide.llm.warc.archives import (
    page_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from moodtide.operators import relational
from tests.llm.corpora import index_by_first_column, read_rows, with_conflicting_columns

# Synthetic page content that mimics WARC record delimiters and headers.
TEXT_WITH_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + "é" * 500


def create_captures_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return page_captures(with_conflicting_columns(pages_df))


def build_warc_record(record_type, record_id, block, *extra_headers):
    headers = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:{record_id}>",
        *extra_headers,
    ]
    headers += [
        "WARC-Date: 2020-01-02T03:04:05Z",
        f"Content-Length: {len(block.encode())}",
    ]
    return "\r\n".join([*headers, "", block, "", ""]).encode()


def test_warc_revisits_job_matches_source_pages(spark, any_corpus):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_rows(any_corpus, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = {}
    for page_id, payload in payloads.items():
        is_revisit = len(payload) >= 1000 and max_id_by_payload[payload] != page_id
        record_fields = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected[page_id] = len(payload), sha1(payload).hexdigest(), *record_fields
    assert index_by_first_column(jobs.warc_revisits(spark, any_corpus)) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_payloads_round_trip_and_are_deduplicated(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (page_id, f"http://example.org/{page_id}", TEXT_WITH_WARC_HEADER)
        for page_id in range(300)
    ]
    rows += [
        rows[0],
        (None, None, TEXT_WITH_WARC_HEADER),
        *((page_id, "x:y", "s" * (999 + page_id % 2)) for page_id in range(300, 304)),
    ]
    archive_dir = f"{tmp_path}/with space"
    files_df = write_archives(
        create_captures_df(spark, rows), archive_dir, file_bytes=5000
    )
    records = resolve_revisits(read_archives(spark, archive_dir)).collect()

    assert files_df.count() > spark.sparkContext.defaultParallelism
    assert Counter(
        (row.capture_id, row.url, row.payload.decode()) for row in records
    ) == Counter(rows)
    response_ids = sorted(
        row.capture_id for row in records if row.record_type == "response"
    )
    assert response_ids == [299, 300, 302, 303]
    assert {row.original_id for row in records} == {None, 299, 303}


def test_writes_standard_headers_and_prevents_header_injection_via_urls(
    spark, tmp_path
):
    rows = [
        (1, "http://a/\r\nWARC-Type: x", TEXT_WITH_WARC_HEADER),
        (2, "http://b/", TEXT_WITH_WARC_HEADER),
    ]
    write_archives(create_captures_df(spark, rows).coalesce(1), str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    content = gzip.decompress(archive_path.read_bytes()).decode()
    assert (
        content.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and content.count(TEXT_WITH_WARC_HEADER) == 1
    )
    assert "\r\nWARC-Target-URI: http://a/%0D%0AWARC-Type:%20x\r\n" in content
    assert "\r\nWARC-Refers-To-Target-URI: http://b/\r\n" in content
    with pytest.raises(ValueError, match="not empty"):
        write_archives(create_captures_df(spark, rows), str(tmp_path))


def test_external_archives_are_resolved_by_digest_and_deduplicated(spark, tmp_path):
    http_headers = "HTTP/1.1 404 Gone\r\n\r\n"
    digest_header = "WARC-Payload-Digest: sha1:MADEUP"
    (tmp_path / "old.warc").write_bytes(
        build_warc_record("request", "a", "GET / HTTP/1.1\r\n\r\n")
        + build_warc_record(
            "response",
            "b",
            http_headers + TEXT_WITH_WARC_HEADER,
            digest_header,
            "WARC-Target-URI: http://b/",
        )
        + build_warc_record(
            "response",
            "c",
            http_headers + TEXT_WITH_WARC_HEADER,
            "WARC-Target-URI: http://c/",
        )
        + build_warc_record(
            "revisit", "d", http_headers, digest_header, "WARC-Target-URI: http://d/"
        )
        + build_warc_record("revisit", "e", http_headers, "WARC-Refers-To: <urn:lost>")
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert [
        row.record_id for row in resolved_df.filter("payload IS NULL").collect()
    ] == ["<urn:e>"]
    write_archives(resolved_df.filter("payload IS NOT NULL"), f"{tmp_path}/new")
    records = read_archives(spark, f"{tmp_path}/new").collect()
    assert Counter(row.record_type for row in records) == {"response": 1, "revisit": 2}
    assert {(row.date, row.http_headers.decode()) for row in records} == {
        ("2020-01-02T03:04:05Z", http_headers)
    }


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_warc_record("response", "a", TEXT_WITH_WARC_HEADER)[:-20]
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_archives(spark, str(tmp_path)).collect()
