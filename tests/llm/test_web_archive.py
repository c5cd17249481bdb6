"""WARC files: round trip, revisits, and the order of the merged index. All pages are made up."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from touchcredit.llm import web_archive

SCHEMA = "page_id long, url string, html string, digest string, captured string, run int"


@pytest.fixture(scope="module")
def pages():
    long, other = "<p>é</p>" * 200, "<i>\x00😀\r\n\r\n</i>" * 100
    made = [
        (1, "https://www.example.com/b?x=1", long), (2, "http://example.com/b?x=1", long), (3, "http://news.example.com/", long),
        (4, None, "short"), (5, "http://a.example.org:8080/é\n", "short"), (6, "http://[broken/", None), (7, "", ""),
        (8, "http://example.com/b?x=1", other), (8, "http://example.com/b?x=1", other), (None, "http://example.com/a", long),
        (9, "http://example.com/z", "x" * 3_000_000),
    ]
    return made + [(100 + i, f"http://site{i % 7}.example/{i % 50}", f"page {i % 90} " * (i % 300)) for i in range(600)]


@pytest.fixture(scope="module")
def archived(spark, pages, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('warc')}"
    data = spark.createDataFrame([(*page, "x", "y", 1) for page in pages], SCHEMA).repartition(5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(web_archive, "ARCHIVE_CAPTURES", 40)
        patch.setattr(web_archive, "MERGED_CAPTURES", 150)
        runs = web_archive.write_archives(data, folder, F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) % 10))
        index = web_archive.merge_index(runs)
    return folder, index, web_archive.read_archives(index, folder).collect()


def test_pages_come_back(archived, pages):
    keepers = {}
    for page_id, _, html in pages:
        if page_id is not None and len((html or "").encode()) >= 1000:
            keepers[html] = max(page_id, keepers.get(html, page_id))
    expected = []
    for page_id, url, html in pages:
        data = (html or "").encode()
        refers_to = keepers.get(html) if page_id is not None and page_id < keepers.get(html, page_id) else None
        address = url and url.replace("\n", "%0A")
        expected.append((page_id, address, refers_to, len(data), hashlib.sha1(data).hexdigest(), None if refers_to else html or ""))
    got = [(r.page_id, r.url, r.refers_to, r.payload_bytes, r.payload_digest, r.html) for r in archived[2]]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in archived[2])


def test_index_is_in_global_order(archived, pages):
    rows = archived[1].orderBy("url_order").collect()
    keys = [(r.url_key, r.captured, r.page_id or 0) for r in rows]
    assert keys == sorted(keys) and len(keys) == len(pages)
    assert len({r.run for r in rows}) > 10 and archived[1].rdd.getNumPartitions() > 3


def test_archives_are_plain_gzip(archived):
    row = archived[1].where("record_type = 'response'").first()
    with gzip.open(row.path) as file:
        assert file.readline() == b"WARC/1.1\r\n"


def test_merge_of_sorted_runs():
    rng = random.Random(1)
    for count in range(9):
        runs = [[(rng.randrange(20), n) for n in range(rng.randrange(6))] for _ in range(count)]
        runs = [sorted((key, (key, n)) for key, n in run) for run in runs]
        merged = list(web_archive.merge_runs(runs))
        assert sorted(merged) == sorted(value for run in runs for _, value in run)
        assert [key for key, _ in merged] == sorted(key for key, _ in merged)


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    index = web_archive.merge_index(web_archive.write_archives(empty, f"file://{tmp_path}"))
    assert web_archive.read_archives(index, f"file://{tmp_path}").count() == 0


def test_url_keys():
    assert web_archive.url_key("https://www.News.example.com:443/A?b=C#d") == "com,example,news)/a?b=c"
    assert web_archive.url_key(None) == ")/"
