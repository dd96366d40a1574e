"""Page versions, ranked search, crawl frontier, link ranks and image files, on small pages made up here."""

import math
from datetime import datetime

import numpy as np
import pytest

from netsift.operators.html import parse_pages
from netsift.plans import pages

SCHEMA = "snap_id long, url string, fetched_at timestamp, status int, content_type string, html string, content binary"


def day(n):
    return datetime(2024, 1, n)


def snapshots(spark, rows):
    """Rows ``(snap_id, url, day, status, html[, content])``."""
    full = [(i, url, day(d), status, "text/html", html, *(rest or (None,))) for i, url, d, status, html, *rest in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_a_version_is_a_run_of_equal_texts(spark):
    rows = [
        (9, "u", 1, 200, "<p>a</p>"), (2, "u", 2, 200, "<b>a</b>"), (3, "u", 3, 200, "b"), (4, "u", 4, 404, "gone"),
        (5, "u", 5, 200, ""), (6, "u", 6, 200, "a"), (8, "u", 6, 200, "c"), (7, "v", 1, 200, "<p></p>"),
    ]
    got = [tuple(r) for r in pages.page_versions_df(snapshots(spark, rows)).orderBy("url", "version").collect()]
    assert got == [
        ("u", 1, 9, day(1), day(3), 2, "a"), ("u", 2, 3, day(3), day(6), 1, "b"), ("u", 3, 6, day(6), day(6), 1, "a"),
        ("u", 4, 8, day(6), None, 1, "c"), ("v", 1, 7, day(1), None, 1, ""),
    ]


def test_ranked_search_scores_by_bm25(spark):
    texts = {"a": "Кот и пёс", "b": "кот КОТ кот", "c": "дом", "d": "", "e": "дом"}
    rows = [(i, url, 1, 200, f"<p>{t}</p>") for i, (url, t) in enumerate(texts.items())]
    terms = spark.createDataFrame([(" Кот ", "l"), ("кот", "l"), ("дом кот дом", "l"), ("", "l"), ("нет", "l")], "term string, listing_url string")
    got = {(r.term, r["rank"]): (r.url, r.score) for r in pages.ranked_page_search_df(snapshots(spark, rows), terms, 3).collect()}

    words = {url: t.lower().split() for url, t in texts.items()}
    mean = sum(map(len, words.values())) / len(words)

    def score(term, url):
        total = 0.0
        for word in set(term.split()):
            df, tf = sum(word in w for w in words.values()), words[url].count(word)
            total += math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len(words[url]) / mean)
        return total

    for term in ("кот", "дом кот дом"):
        best = sorted((-round(score(term, u), 9), u) for u in words if set(term.split()) & set(words[u]))[:3]
        for rank, (_, url) in enumerate(best, 1):
            found = got.pop((term, rank))
            assert found == (url, pytest.approx(score(term, url)))
    assert not got


LINKED = {
    "http://h/a": ["/b", "/b#x", "/a", "/c", "/missing", "HTTP://other/x", "mailto:me"],
    "http://h/b": ["/c", "/failed#top", "/missing"],
    "http://h/c": ["/a"],
    "http://h/d": ["/c"],
    "http://h/e": [],
}


def linked_pages(spark):
    rows = [(i, url, 2, 200, "".join(f'<a href="{h}">x</a>' for h in hrefs) + ".") for i, (url, hrefs) in enumerate(LINKED.items())]
    old = (50, "http://h/e", 1, 200, '<a href="/only-old">x</a>')
    failed = [(51, "http://h/failed", 1, 500, None), (52, "http://h/failed", 3, 404, "x"), (53, "http://h/failed", 2, 200, "")]
    return snapshots(spark, [*rows, old, *failed])


def test_image_files_are_written_by_split(spark, workdir):
    files = spark.createDataFrame([("u", "train", "train/a.png", bytearray(b"1")), ("v", "val", "val/a.png", bytearray(b"2"))],
                                  "url string, split string, path string, content binary")
    pages.write_image_files(files, f"{workdir}/images")
    assert [bytes(r.content) for r in spark.read.parquet(f"{workdir}/images/split=val").collect()] == [b"2"]


def test_pages_reach_python_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    plain = spark.newSession()
    plain.conf.unset(key)
    pages = plain.createDataFrame([(1, "<p>a</p>")], "snap_id long, html string")
    assert parse_pages(pages).first()["text"] == "a"
    assert int(plain.conf.get(key)) <= 512
    plain.conf.set(key, 2000)
    parse_pages(pages)
    assert plain.conf.get(key) == "2000"


def test_image_urls_in_a_session_without_settings(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    plain = spark.newSession()
    plain.conf.unset(key)
    snaps = plain.createDataFrame([(1, "http://a.test/", '<img src="b.png">')], "snap_id long, url string, html string")
    assert pages.image_urls_df(snaps).first()["image_url"] == "http://a.test/b.png"
    assert int(plain.conf.get(key)) <= 512
