"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import json
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, collect_rows
from tillroll.llm.capture_index import CaptureIndex, to_url_key
from tillroll.llm.warc import read_records, to_target_uri, write_archives

NOW = datetime(2024, 5, 1, tzinfo=UTC)
SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (
            n,
            f"https://{'blog.' * (n % 2)}site{n % 5}.example.org/{n}",
            f"<p>é😀 {n % 150}</p>",
        )
        for n in range(200)
    ),
    *((n, "http://busy.example.com/", f"visit {n}") for n in range(200, 300)),
    (-1, None, None),
    (-2, "not a url\r\nWARC-Type: forged é", ""),
    (-3, "", "\r\n\r\nWARC/1.1\r\n\r\n" + "long " * 500_000),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl") / "with space"
    pages = (
        spark.createDataFrame(PAGES, SCHEMA)
        .coalesce(3)
        .withColumns({"content": lit(0), "original": lit(0)})
    )
    captures = write_archives(
        pages, str(crawl_dir / "archives"), NOW, archive_bytes=20_000
    )
    original_setting = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    CaptureIndex.build(captures, str(crawl_dir / "index"), block_lines=7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", original_setting)
    return crawl_dir, CaptureIndex.load(spark, str(crawl_dir / "index"))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://me@WWW.Example.com:443/A?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://blog.example.com.:8080", "com,example,blog:8080)/"),
        ("example.org/a b", "org,example)/a%20b"),
        (None, "about:blank)/"),
    ],
)
def test_url_keys_reverse_the_host(url, key):
    assert to_url_key(url) == key


def test_all_pages_round_trip_through_the_index(spark, archived):
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        original_id = max(
            other_id for other_id, _, text in PAGES if (text or "") == (html or "")
        )
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, to_target_uri(url), len(payload), digest, *record_fields)
        )
    records = read_records(
        archived[1].find(spark.createDataFrame(PAGES, SCHEMA), "capture")
    )
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows_equal(records.select(*columns), expected)


@pytest.mark.parametrize(
    ("match", "url", "page_ids"),
    [
        ("url", "HTTPS://www.busy.example.com#top", range(200, 300)),
        ("url", "http://site0.example.org/1", []),
        ("prefix", "http://site0.example.org/1", [10, *range(100, 200, 10)]),
        ("domain", "site3.example.org", range(3, 200, 5)),
        ("domain", "site.example.org", []),
    ],
)
def test_lookups_span_blocks_and_shards(spark, archived, match, url, page_ids):
    captures = archived[1].find(
        spark.createDataFrame([(url,)], "url string").coalesce(1), match
    )
    assert sorted(row.page_id for row in captures.collect()) == list(page_ids)


def test_writes_standard_warc_and_sorted_cdx_with_sparse_index(archived):
    crawl_dir, index = archived
    record_types = []
    for path in (crawl_dir / "archives").iterdir():
        content = gzip.decompress(path.read_bytes())
        while content:
            header, _, rest = content.partition(b"\r\n\r\n")
            size = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[size : size + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
            content = rest[size + 4 :]
    assert record_types.count(b"warcinfo") > 3 and (
        record_types.count(b"response"),
        record_types.count(b"revisit"),
    ) == (252, 51)

    shards = [crawl_dir / "index" / shard["name"] for shard in index.shards]
    lines = [
        line
        for path in shards
        for line in gzip.decompress(
            path.with_suffix(".cdx.gz").read_bytes()
        ).splitlines()
    ]
    entry_count = sum(
        len(json.loads(path.with_suffix(".json").read_text())) for path in shards
    )
    assert (
        len(shards) > 1
        and lines == sorted(lines)
        and len(lines) == len(PAGES) > 5 * entry_count
    )


def test_small_payloads_null_ids_and_duplicate_rows_are_written_as_responses(
    spark, tmp_path
):
    rows = [
        (1, "a", "ab"),
        (2, "b", "ab"),
        (3, "c", "abc"),
        (4, "d", "abc"),
        (4, "d", "abc"),
        (None, "e", "abc"),
    ]
    captures = write_archives(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path), NOW, min_revisit_bytes=3
    )
    actual = read_records(captures).select("page_id", "refers_to", "refers_to_url")
    assert_rows_equal(
        actual,
        [(3, 4, "d"), *((page_id, None, None) for page_id in (1, 2, 4, 4, None))],
    )
    with pytest.raises(Exception, match="Compressed file ended"):
        read_records(captures.withColumn("length", col("length") - 9)).collect()


def test_empty_index_returns_no_matches(spark, tmp_path):
    captures = write_archives(
        spark.createDataFrame([], SCHEMA), str(tmp_path / "archives"), NOW
    )
    index = CaptureIndex.build(captures, str(tmp_path / "index"))
    assert (
        collect_rows(read_records(index.find(spark.createDataFrame(PAGES[:1], SCHEMA))))
        == []
    )
