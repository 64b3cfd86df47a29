"""All pages in these tests are synthetic, and some archives are intentionally corrupted."""

from __future__ import annotations

import gzip
import math
from collections import Counter
from datetime import timedelta
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from barloom.llm.capture_index import (
    SORT_KEY,
    get_capture_history,
    fetch_payloads,
    index_captures,
    merge_sorted,
    url_key,
)
from barloom.llm.warc import read_records, write_archives
from tests.builders import NOON, make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp"


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_merge_sorted_matches_stable_sort_within_comparison_bound(runs):
    comparisons = []

    class Item(tuple):
        def __lt__(self, other):
            comparisons.append(None)
            return self[0] < other[0]

    tagged_runs = [
        [Item((value, run_index)) for value in run]
        for run_index, run in enumerate(runs)
    ]
    merged = [tuple(item) for item in merge_sorted(tagged_runs)]
    assert merged == sorted(tuple(item) for run in tagged_runs for item in run)
    assert len(comparisons) <= len(runs) + len(merged) * math.ceil(
        math.log2(len(runs) or 1)
    )


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTPS://user@WWW.Example.org:443/A?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org.:8080", "org,example,blog:8080)/"),
        ("http://example.org/é b", "org,example)/%c3%a9%20b"),
        ("mailto:Someone", "mailto:someone"),
        ("", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    injected_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    htmls = [
        *EDGE_CASE_TEXTS,
        *["é" * 50] * 3,
        *["x" * 99] * 2,
        injected_headers,
        injected_headers,
    ]
    urls = [
        None,
        "",
        "http://example.org/a\r\nWARC-Type: revisit",
        "http://example.org/🙂",
    ]
    rows = [(page_id, urls[page_id % 4], html) for page_id, html in enumerate(htmls)]
    rows += [rows[9], rows[10], (None, None, injected_headers)]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows), "digest", "payload", "original", "date"
    )
    index = index_captures(write_archives(pages, str(tmp_path / "a crawl [1]")))

    original_ids = {10: 9, 11: 9, 15: 14}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert Counter(
        collect_sorted(
            index,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
    ) == Counter(
        (
            n,
            len(payload),
            sha256(payload).hexdigest(),
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
        )
        for n, payload in payloads
    )
    fetched_df = fetch_payloads(index, index).join(index, "serial")
    assert Counter(collect_sorted(fetched_df, "page_id", "payload")) == Counter(
        payloads
    )
    archives = list((tmp_path / "a crawl [1]").glob("*.warc.gz"))
    assert (
        b"".join(gzip.decompress(path.read_bytes()) for path in archives).count(
            ("é" * 50).encode()
        )
        == 2
    )
    records = [record.fields for path in archives for record in read_records(str(path))]
    referenced_ids = {
        fields["warc-refers-to"]
        for fields in records
        if fields["warc-type"] == "revisit"
    }
    assert len(referenced_ids) == 2 and referenced_ids <= {
        fields["warc-record-id"] for fields in records
    }


def test_index_is_globally_sorted_when_skewed_url_spans_partitions(strained, tmp_path):
    rng = Random(0)
    urls = [
        "https://www.example.org/hot",
        "http://example.org/hot#top",
        *(f"http://{c}.example.net/" for c in "abcd"),
    ]
    rows = [
        (n, rng.choice(urls), "same " * 30, NOON + timedelta(hours=rng.randrange(50)))
        for n in range(600)
    ]
    pages = make_df(strained(100), PAGE_SCHEMA, rows)
    archives = write_archives(
        pages, str(tmp_path), col("fetched_at"), archive_bytes=20_000
    )
    assert archives.count() > 8
    index = index_captures(archives.union(archives), run_rows=16, range_rows=50)
    keys = [row[1:] for row in collect_sorted(index, "serial", *SORT_KEY)]
    assert keys == sorted(keys) and len(keys) == 600
    history = get_capture_history(index, "http://EXAMPLE.org/hot").collect()
    assert [row.timestamp for row in history] == sorted(
        f"{ts:%Y%m%d%H%M%S}" for _, url, _, ts in rows if "hot" in url
    )
    assert len({row.serial >> 33 for row in history}) >= 3


def test_incremental_indexing_does_not_reread_old_archives(spark, tmp_path):
    def write_crawl(name: str, hours: range):
        rows = [
            (hour, f"http://example.org/{hour % 3}", name, NOON + timedelta(hours=hour))
            for hour in hours
        ]
        return write_archives(
            make_df(spark, PAGE_SCHEMA, rows), str(tmp_path / name), col("fetched_at")
        )

    old_archives = write_crawl("old", range(0, 60, 2))
    new_archives = write_crawl("new", range(1, 60, 2))
    existing_index = with_conflicting_columns(index_captures(old_archives), "run")
    for path in tmp_path.glob("old/*.warc.gz"):
        path.write_bytes(b"no longer readable")
    merged_index = index_captures(
        old_archives.union(new_archives), existing_index, run_rows=4, range_rows=10
    )
    assert [
        page_id for _, page_id in collect_sorted(merged_index, "serial", "page_id")
    ] == sorted(range(60), key=lambda hour: hour % 3)


def test_fetch_payloads_resolves_third_party_revisits_and_keeps_unmatched_rows(
    spark, tmp_path
):
    def make_record(record_type: str, path: str, digest: str, body: str = "") -> bytes:
        headers = f"WARC-Type: {record_type}\r\nWARC-Target-URI: <http://example.org/{path}>\r\nWARC-Payload-Digest: {digest}"
        return gzip.compress(
            f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
        )

    records = [
        ("response", "a", "sha1:AAAA", "body"),
        ("revisit", "b", "sha1:AAAA"),
        ("revisit", "c", "sha1:BBBB"),
    ]
    (tmp_path / "other.warc.gz").write_bytes(
        b"".join(make_record(*fields) for fields in records)
    )
    index = index_captures(
        make_df(spark, "archive string", [(str(tmp_path / "other.warc.gz"),)])
    )
    assert [payload for _, payload in collect_sorted(fetch_payloads(index, index))] == [
        b"body",
        b"body",
        None,
    ]


def test_corrupt_archive_raises_error(spark, tmp_path):
    archives = write_archives(
        make_df(spark, PAGE_SCHEMA, [(1, "http://example.org/", "intact")]),
        str(tmp_path),
    )
    (path,) = Path(tmp_path).glob("*.warc.gz")
    original_bytes = path.read_bytes()
    page_record = list(read_records(str(path)))[1]
    path.write_bytes(original_bytes[:-5])
    with pytest.raises(ValueError, match=f"damaged at byte {page_record.offset}"):
        list(read_records(str(path)))
    path.write_bytes(
        gzip.compress(
            gzip.decompress(original_bytes[page_record.offset :]).replace(
                b"intact", b"forged"
            )
        )
    )
    with pytest.raises(PySparkException, match="contradicts its digest"):
        index_captures(archives)


def test_empty_crawl_produces_empty_index_and_cannot_be_overwritten(spark, tmp_path):
    assert (
        collect_sorted(
            index_captures(
                write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path))
            )
        )
        == []
    )
    with pytest.raises(PySparkException, match="already exists"):
        write_archives(make_df(spark, PAGE_SCHEMA, [(1, None, "late")]), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))
