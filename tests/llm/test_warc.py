import gzip
import re
from datetime import datetime

import pytest

from escapecast.llm.capture_index import MAX_KEY_LENGTH, build_index, look_up, url_key
from escapecast.llm.jobs import archive_pages
from escapecast.llm.jobs_sql import ARCHIVED_PAGES_SQL
from escapecast.llm.warc import read_records, write_archives
from escapecast.llm.warc_records import parse_record
from escapecast.operators.relational import local_table
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2020, 1, 2, 12)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.com/A?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://user@blog.example.com:80", "com,example,blog)/"),
        ("example.com:8080/a b/é", "com,example:8080)/a%20b/%c3%a9"),
        (None, "about:blank)/"),
        ("?", ")/"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_long_keys_stay_bounded_and_distinct():
    keys = {url_key(f"http://example.com/{'x' * 5000}{suffix}") for suffix in "ab"}
    assert [len(key) for key in keys] == [MAX_KEY_LENGTH] * 2


def test_archive_matches_expected_warc_bytes(spark, tmp_path):
    write_archives(
        local_table(spark, PAGES_SCHEMA, [(7, "http://example.com/a b", "abc")]),
        str(tmp_path),
        NOON,
    ).collect()
    (archive,) = tmp_path.glob("*.warc.gz")
    assert re.sub(
        rb"<urn:uuid:[0-9a-f-]{36}>", b"<id>", gzip.decompress(archive.read_bytes())
    ) == (
        b"WARC/1.1\r\n"
        b"WARC-Type: response\r\n"
        b"WARC-Record-ID: <id>\r\n"
        b"WARC-Date: 2020-01-02T12:00:00Z\r\n"
        b"WARC-Target-URI: http://example.com/a%20b\r\n"
        b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        b"Page-ID: 7\r\n"
        b"Content-Type: application/http; msgtype=response\r\n"
        b"Content-Length: 81\r\n"
        b"\r\n"
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\nabc"
        b"\r\n\r\n"
    )


def test_job_matches_sql(spark, data_dir):
    assert_same_rows(
        archive_pages(spark, data_dir).collect(),
        run_corpus_sql(data_dir, ARCHIVED_PAGES_SQL),
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_pages_and_skewed_groups_round_trip(spark, tmp_path):
    # Synthetic input that mimics WARC record framing, used as both a payload and a URL.
    fake_header = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
    payloads = [
        *EDGE_CASE_TEXTS,
        fake_header,
        "é" * 500,
        "x" * 999,
        "long" * 1_000_000,
    ] * 2
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]
    rows += [
        (100 + n, url, "hot" * 400)
        for n, url in enumerate([*EDGE_CASE_TEXTS, fake_header] + ["hot.example"] * 200)
    ]
    rows += [
        rows[-1],
        rows[-2],
        (None, None, "hot" * 400),
        (None, None, "alone" * 400),
        (None, None, "alone" * 400),
    ]
    with_conflicting_columns(local_table(spark, PAGES_SCHEMA, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    archived_df = archive_pages(spark, str(tmp_path), str(tmp_path / "with blank"))
    assert_same_rows(
        archived_df.collect(), run_corpus_sql(str(tmp_path), ARCHIVED_PAGES_SQL)
    )


def test_write_archives_rotates_files_deduplicates_payloads_and_is_idempotent(
    spark, tmp_path
):
    rows = [
        (page_id, f"http://example.com/{page_id}", "ab"[page_id > 0] * 2000)
        for page_id in range(3)
    ]
    pages = local_table(spark, PAGES_SCHEMA, rows).coalesce(1)
    for _ in range(2):
        captures = write_archives(pages, str(tmp_path), NOON, archive_bytes=1)
    records = {
        (r := parse_record(gzip.decompress(file.read_bytes()))).page_id: r
        for file in tmp_path.iterdir()
    }
    assert len(list(tmp_path.iterdir())) == 3 and [
        len(records[n].payload) for n in range(3)
    ] == [2000, 0, 2000]
    assert records[1].fields["WARC-Refers-To"] == records[2].fields["WARC-Record-ID"]
    assert records[1].fields["WARC-Date"] == "2020-01-02T12:00:00Z"
    assert collect_sorted_rows(
        read_records(captures, str(tmp_path)), "page_id", "payload"
    ) == [(n, h.encode()) for n, _, h in rows]


@pytest.mark.usefixtures("as_if_large")
def test_lookup_returns_matching_captures_across_blocks_and_shards(spark, tmp_path):
    hosts = ["a.org", "www.a.org", "x.a.org", "a-b.org", "ab.org", "a.com"]
    rows = [(n, f"http://{hosts[n % 6]}/{n % 11}", "") for n in range(300)]
    index_dir = str(tmp_path / "index")
    build_index(
        write_archives(
            local_table(spark, PAGES_SCHEMA, rows), str(tmp_path / "archives"), NOON
        ),
        index_dir,
        block_lines=4,
    )
    assert len(list(tmp_path.glob("index/*.cdxj.gz"))) > 1
    urls = local_table(
        spark,
        "url string",
        [("https://A.org/1",), ("a.org/1",), ("unknown.net",), (None,)],
    )
    predicates = {
        "exact": lambda host, page: host < 2 and page == 1,
        "prefix": lambda host, page: host < 2 and page in (1, 10),
        "host": lambda host, page: host < 2,
        "domain": lambda host, page: host < 3,
    }
    for match_type, predicate in predicates.items():
        page_ids = sorted(
            row.page_id for row in look_up(urls, index_dir, match_type).collect()
        )
        assert page_ids == [n for n in range(300) if predicate(n % 6, n % 11)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    local_table(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archive_pages(spark, str(tmp_path)).collect() == []
