"""Tests for writing pages to a WARC archive and reading them back."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from ledgerloom.definitions import sql_definition
from ledgerloom.llm.capture_index import url_key
from ledgerloom.llm.queries import archive_round_trip
from ledgerloom.llm.warc import WebArchive
from ledgerloom.llm.warc_records import parse_record
from tests.llm.corpus import random_text, table, with_conflicting_columns
from tests.support.compare import diff_against_sql

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic payload and URL that mimic WARC record delimiters and headers.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
ROWS = [
    (-1, "http://example.com/a\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (1, "https://WWW.Example.com:443/p?b=2&a=1#top", WARC_LIKE_PAYLOAD),
    (2, "http://example.com/p?a=1&b=2", "x" * 99),
    (3, "http://blog.example.com/ä ö", "x" * 99),
    (4, "http://example.community/", "é" * 50),
    (5, "http://example.com:8080", "é" * 50),
    (6, None, None),
    (7, "", ""),
    (8, "no url [", random_text(0, 300_000)),
    *((n, "http://hot.example.org/", "y" * 200) for n in range(10, 110)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web archive") / "crawl"


@pytest.fixture(scope="module")
def archive(spark, folder):
    archive = WebArchive(spark, str(folder))
    pages_df = with_conflicting_columns(
        table(spark, [*ROWS, ROWS[0], (None, "http://example.com/", "")], PAGE_SCHEMA)
    )
    archive.write(
        pages_df, datetime(2024, 5, 6, tzinfo=UTC), file_bytes=4000, block_lines=4
    )
    return archive


def test_all_pages_round_trip(spark, archive):
    records = archive.read(
        archive.captures_of_pages(table(spark, ROWS, PAGE_SCHEMA))
    ).collect()
    records_by_id = {record.page_id: record for record in records}
    assert len(records) == len(ROWS)
    revisits = {r.page_id: r.refers_to for r in records if r.record_type == "revisit"}
    assert revisits == {1: -1, 5: 4} | dict.fromkeys(range(11, 110), 10)
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        assert records_by_id[revisits.get(page_id, page_id)].payload == payload
        assert records_by_id[page_id].digest == hashlib.sha256(payload).hexdigest()


def test_looks_up_captures_by_url_and_domain(spark, archive):
    def collect_page_ids(captures_df):
        return sorted(row.page_id for row in captures_df.collect())

    urls = [
        "http://example.com/p?b=2&a=1",
        "http://hot.example.org",
        "http://z.zz",
        None,
    ]
    url_captures_df = archive.captures_of_urls(table(spark, zip(urls), "url string"))
    assert collect_page_ids(url_captures_df) == [1, 2, *range(10, 110)]
    domains_df = table(
        spark, [("example.com",), ("blog.example.com",)], "domain string"
    )
    assert collect_page_ids(archive.captures_of_domains(domains_df)) == [-1, 1, 2, 3, 5]


def test_writes_standard_gzip_files_and_sparse_index(spark, archive, folder):
    for file in (folder / "records").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )
    block_files = (folder / "index/blocks").iterdir()
    index_lines = sum(
        sorted(gzip.decompress(file.read_bytes()).splitlines() for file in block_files),
        [],
    )
    assert len(index_lines) == len(ROWS)
    assert index_lines == sorted(index_lines)
    assert spark.read.parquet(str(folder / "index/directory")).count() < len(ROWS) / 3


def test_rejects_truncated_record_and_existing_archive(spark, archive):
    # Synthetic record whose content block is shorter than its Content-Length header declares.
    with pytest.raises(ValueError, match="not as long"):
        parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
    with pytest.raises(FileExistsError):
        archive.write(table(spark, [], PAGE_SCHEMA))


def test_url_key_normalizes_url_and_reverses_host():
    assert (
        url_key("HTTP://me@www.Example.com:80/A?z=1&b=2#f") == "com,example)/a?b=2&z=1"
    )
    assert url_key("https://a.b.example.com:8443") == "com,example,b,a:8443)/"


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_round_trip_matches_sql_definition(spark, tmp_path, rows):
    table(spark, rows, PAGE_SCHEMA).toPandas().astype(
        {"url": "string", "html": "string"}
    ).to_parquet(tmp_path / "pages.parquet")
    result_df = archive_round_trip(spark, str(tmp_path))
    assert (
        diff_against_sql(result_df, sql_definition(archive_round_trip), str(tmp_path))
        is None
    )
