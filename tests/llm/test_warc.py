"""WARC archives: what is written and read back against plain hashes, and odd rows."""

from __future__ import annotations

import base64
import hashlib

from eventide.llm import warc

PAGES = "page_id long, url string, html string, payload string"


def _expected(pages: list[tuple]) -> list[tuple]:
    first: dict = {}
    for i, _, html, _ in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    out = []
    for i, _, html, _ in pages:
        data = (html or "").encode()
        again = i != first.get(html or "", i)
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if again else "response", first[html or ""] if again else None))
    return sorted(out, key=repr)


def test_archives_equal_plain_hashes(spark, tmp_path):
    long_page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20_000
    pages = [(5, "http://a/\r\nx", "<p>same</p>", "x"), (3, "http://b/", "<p>same</p>", "x"), (9, None, None, "x"),
             (8, "http://c/", "", "x"), (7, "http://d/", long_page, "x"), (7, "http://d/", long_page, "x"),
             (2, "http://e/", "\n\r\n", "x"), (None, "http://f/", "<p>same</p>", "x")]
    spark.createDataFrame(pages, PAGES).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(tuple, warc.page_archives(spark, str(tmp_path)).collect()), key=repr)
    assert got == _expected(pages)


def test_many_revisits_are_joined_by_a_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BROADCAST_ROWS", 0)
    pages = [(i, "http://a/", f"page {i % 3}", "x") for i in range(12)]
    spark.createDataFrame(pages, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, warc.page_archives(spark, str(tmp_path)).collect()), key=repr) == _expected(pages)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.page_archives(spark, str(tmp_path)).count() == 0
