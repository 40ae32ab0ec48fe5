"""Tests for WARC archive round trips and capture index lookups. All pages are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ordered
from winledger.llm import warc
from winledger.llm.capture_index import CaptureIndex, url_key
from winledger.operators.frames import create_literal_df

PAGES = [
    *[
        (
            i,
            f"https://{['www', 'blog', 'm'][i % 3]}.site{i % 7}.example/{i}",
            f"<p>{i % 90}</p>",
        )
        for i in range(120)
    ],
    *[(200 + i, "http://busy.example/", "<p>busy</p>") for i in range(60)],
    (300, None, None),
    (301, "", ""),
    (
        302,
        "no url\r\nWARC-Type: forged é ",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    ),
    (303, "http://long.example/" + "a" * 5_000, "x" * 3_000_000),
    (304, "http://long.example/" + "a" * 5_001, "twice"),
    (304, "http://long.example/" + "a" * 5_001, "twice"),
    (None, "http://site1.example.other/", "<p>1</p>"),
]


def pages(spark, rows):
    df = create_literal_df(spark, rows, "page_id long, url string, html string")
    return df.selectExpr(
        "*", "1 AS payload", "1 AS file", "1 AS low", "1 AS original"
    ).repartition(3)


def create_urls_df(spark, *urls):
    return create_literal_df(spark, [[url] for url in urls], "url string")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl") / "100% of it"
    captures_df = warc.write_archives(
        pages(spark, PAGES), f"{crawl_dir}/archives", file_bytes=2_000
    )
    return crawl_dir, CaptureIndex.build(
        captures_df, f"{crawl_dir}/index", block_lines=8
    )


def test_round_trip_through_index(spark, stored):
    crawl_dir, index = stored
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = min(
            i
            for i, _, other_html in PAGES
            if (other_html or "") == (html or "") and i is not None
        )
        fields = (
            ("response", payload, None)
            if original_id == page_id
            else ("revisit", None, original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *fields,
            )
        )
    records_df = warc.read_records(
        index.find(pages(spark, PAGES)), f"{crawl_dir}/archives"
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    ]
    assert ordered(records_df.select(columns).collect()) == ordered(expected)


def test_archives_can_be_read_sequentially_without_index(stored):
    record_count = 0
    for path in (stored[0] / "archives").glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                headers = dict(
                    line.rstrip().split(b": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                archive.read(int(headers[b"Content-Length"]))
                assert version == b"WARC/1.1\r\n" and archive.read(4) == b"\r\n\r\n"
                record_count += {
                    b"WARC-Record-ID",
                    b"WARC-Date",
                    b"WARC-Target-URI",
                } <= set(headers)
    assert record_count == len(PAGES)


def test_lookups_by_url_and_by_site(spark, stored):
    index = CaptureIndex(spark, stored[1].folder)
    urls_df = create_urls_df(
        spark,
        "HTTP://Site0.example:80/0#top",
        "http://busy.example",
        "http://absent.example/",
        "zz.zz",
    )
    assert sorted(row.page_id for row in index.find(urls_df).collect()) == [
        0,
        *range(200, 260),
    ]
    site_captures_df = index.find_sites(create_urls_df(spark, "site1.example"))
    assert sorted(row.page_id for row in site_captures_df.collect()) == [
        *range(1, 120, 7)
    ]


def test_lookup_reads_only_matching_blocks(spark, tmp_path):
    captures_df = warc.write_archives(pages(spark, PAGES[:120]), f"{tmp_path}/archives")
    index = CaptureIndex.build(captures_df, f"{tmp_path}/index", block_lines=8)
    # Deliberately corrupt every block that starts after the lookup key.
    for block in (
        spark.read.parquet(f"{index.folder}/directory")
        .filter("first_key > 'example,site0)/21'")
        .collect()
    ):
        with open(f"{index.folder}/blocks/{block.file}", "r+b") as file:
            file.seek(block.offset)
            file.write(bytes(block.length))
    assert [
        row.page_id
        for row in index.find(create_urls_df(spark, "site0.example/21")).collect()
    ] == [21]


def test_url_key_reverses_host(spark):
    urls_df = create_urls_df(
        spark,
        "https://me@Blog.Example.com:8080/A?y=2&x=1#top",
        "http://www.example.com",
        None,
    )
    keys = [row[0] for row in urls_df.select(url_key(F.col("url"))).collect()]
    assert keys == ["com,example,blog:8080)/a?x=1&y=2", "com,example)/", ")/"]


def test_handles_empty_input(spark, tmp_path):
    index = CaptureIndex.build(
        warc.write_archives(pages(spark, []), f"{tmp_path}/archives"),
        f"{tmp_path}/index",
    )
    assert warc.read_records(
        index.find(create_urls_df(spark, "a.example")), f"{tmp_path}/archives"
    ).isEmpty()
