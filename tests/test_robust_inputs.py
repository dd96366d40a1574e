"""Jobs on damaged, deep and unusual inputs, all made up here, with expected values written out."""

import gzip
import io
import json
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.operators import crawl, extract, html, text
from netsift.plans import pages, wiki
from netsift.sinks.keyed import KeyedUpdateLog
from netsift.sources.archive_files import archive_bodies, archive_index

DAY = datetime(2024, 1, 1)


@pytest.mark.parametrize("href, target", [
    ("http://h/a/../b", "http://h/b"), ("/a/./b/..", "http://h/a/"), ("?", "http://h/p/q?"), ("?x=1", "http://h/p/q?x=1"),
    ("../../../g", "http://h/g"), ("", "http://h/p/q?k"), ("#f", "http://h/p/q?k#f"), ("//i/x/../y?../z", "http://i/y?../z"),
])
def test_references_resolve_by_the_standard(href, target):
    assert html.resolve_reference("http://h/p/q?k#old", href) == target


def test_ancestors_300_levels_up_are_seen(spark):
    page = '<li class="item">' + "<div>" * 300 + '<a href="/x">deep</a>'
    parsed = html.parse_pages(spark.createDataFrame([(1, "http://h/", page)], "snap_id long, url string, html string"))
    assert [r.text for r in extract.select_elements(parsed, "a", (), "li", ("item",)).collect()] == ["deep"]


def test_srcset_candidates_on_new_lines_and_links_with_line_breaks(spark):
    row = spark.range(1).select(extract.pick_srcset(F.lit("s.png 100w,\n l.png 800w")).alias("u")).first()
    assert row.u == "l.png"
    links = spark.createDataFrame([("a",), ("a\n",), ("a.b",), ("",), ("?x",)], "href string")
    assert [r.href for r in extract.subpage_links(links).collect()] == ["a", "", "?x"]


def test_keywords_match_by_full_case_folding(spark):
    rows = [(i, f"http://h/{i}", DAY, 200, "text/html", f"<p>{t}</p>", None) for i, t in enumerate(["Straße", "GROẞ", "ΛΟΓΟΣ", "x"])]
    schema = "snap_id long, url string, fetched_at timestamp, status int, content_type string, html string, content binary"
    hits = pages.keyword_hits_df(spark.createDataFrame(rows, schema), ["STRASSE", "Straße", "gross", "λόγος", "λογος"]).collect()
    assert {(r.snap_id, r.keyword) for r in hits} == {(0, "STRASSE"), (0, "Straße"), (1, "gross"), (2, "λογος")}
    assert spark.range(1).select(text.case_fold(F.lit(None).cast("string"))).first()[0] is None


def _parse(i, name, links, when=1):
    body = {"parse": {"title": name, "pageid": i, "links": [{"ns": 0, "exists": "", "*": x} for x in links]}}
    return (i, "parse", "en", name, datetime(2024, 1, when), json.dumps(body))


def test_link_walk_uses_the_latest_response_and_draws_expanded_articles(spark):
    rows = [_parse(1, "A", ["B", "C"]), _parse(2, "B", ["D", "E"]), _parse(3, "C", ["F"]), _parse(4, "D", ["G"])]
    broken = _parse(5, "B", ["Z"], when=2)
    schema = "resp_id long, api string, lang string, name string, fetched_at timestamp, response string"
    walk = lambda r, budget: wiki.link_walk(spark.createDataFrame(r, schema), "A", "en", 4, budget)
    nodes, edges = walk(rows, 4)
    assert [(r.src, r.dst) for r in edges.orderBy("visit").collect()] == [("A", "B"), ("A", "C"), ("B", "D")]
    assert [r.title for r in nodes.filter("expanded").orderBy("visit").collect()] == ["A", "B"]
    nodes, edges = walk([*rows, (*broken[:5], broken[5][:-9])], 9)
    assert {(r.src, r.dst) for r in edges.collect()} == {("A", "B"), ("A", "C"), ("C", "F")}


def test_updates_after_compacting_win(spark, workdir):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    log = KeyedUpdateLog(f"{workdir}/log", ["k"])
    assert log.read(spark, schema).count() == 0
    for batch in (8, 9):
        log.upsert(spark.createDataFrame([(1, f"b{batch}"), (batch, "own")], schema), batch)
    log.compact(spark, schema, 9)
    log.upsert(spark.createDataFrame([(1, "b10")], schema), 10)
    assert {r.k: r.v for r in log.read(spark, schema).collect()} == {1: "b10", 8: "own", 9: "own"}


def test_a_damaged_zip_member_leaves_the_others(spark):
    body = io.BytesIO()
    with zipfile.ZipFile(body, "w") as archive:
        archive.writestr("bad.txt", b"damaged here")
        archive.writestr("good.txt", b"fine")
    data = body.getvalue().replace(b"damaged", b"DAMAGED", 1)
    rows = crawl.zip_entries(spark.createDataFrame([("z", bytearray(data))], "name string, content binary"), "name").collect()
    assert {r.path: r.content and bytes(r.content) for r in rows} == {"bad.txt": None, "good.txt": b"fine"}


def _record(kind, block):
    return gzip.compress(b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, len(block), block))


def test_bodies_from_archive_ranges(spark):
    page = "<p>Straße</p>".encode()
    packed = gzip.compress(page)
    request = _record(b"request", b"GET / HTTP/1.1\r\n\r\n")
    plain = _record(b"response", b"HTTP/1.1 200 OK\r\n\r\n" + page)
    coded = _record(b"response", b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n%x\r\n%s\r\n0\r\n\r\n" % (len(packed), packed))
    empty = _record(b"response", b"HTTP/1.1 204 No\r\n\r\n")
    stored = request + plain + coded + empty
    at = [100, 100 + len(request), 100 + len(request + plain), 100 + len(request + plain + coded)]
    files = spark.createDataFrame([("f", 100, bytearray(stored))], "filename string, start long, content binary")
    ranges = [
        (at[0], len(request + plain), page, None), (at[1], len(plain), page, None), (at[2], len(coded), page, None),
        (at[3], len(empty), b"", None), (at[0], len(request), None, "no_response"), (at[1], len(plain) - 5, None, "no_response"),
        (99, 10, None, "not_stored"), (at[3], len(empty) + 1, None, "not_stored"), (2**63 - 1, 2**63 - 1, None, "not_stored"),
        (at[0], 0, None, "bad_range"), ("-1", 5, None, "bad_range"), (None, 5, None, "bad_range"), ("1\n", 5, None, "bad_range"), (2**63, 5, None, "bad_range"),
    ]
    text_of = lambda x: None if x is None else str(x)
    lines = [(i, "http://h/", "20240101000000", "f", text_of(a), text_of(n)) for i, (a, n, _, _) in enumerate(ranges)]
    index = spark.createDataFrame(lines + lines[:3], "seq long, url string, timestamp string, filename string, offset string, length string")
    got = {r.seq: (None if r.body is None else bytes(r.body), r.error) for r in archive_bodies(index, files).collect()}
    assert got == {i: (body, error) for i, (_, _, body, error) in enumerate(ranges)}


def test_archive_index_ends_at_the_first_damaged_record(spark):
    head = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://h/%s\r\nWARC-Date: 2024-05-01T23:30:00%s\r\nContent-Length: %d\r\n\r\n"
    record = lambda name, zone, http: gzip.compress(head % (name, zone, len(http)) + http + b"\r\n\r\n")
    first = record(b"a#x", b"Z", b"HTTP/1.1 200 OK\r\ncontent-TYPE:  Text/HTML ; charset=utf-8\r\n\r\n" + b"x" * 200_000)
    second = record(b"b", b"-01:00", b"HTTP/1.0 404 Not Found\r\n\r\n")
    request = _record(b"request", b"GET / HTTP/1.1\r\n\r\n")
    rows = [("whole", 10, bytearray(first + request + second)), ("broken", 0, bytearray(request + second[:-3])), ("none", 0, bytearray())]
    index, broken = archive_index(spark.createDataFrame(rows, "filename string, start long, content binary"))
    assert sorted(tuple(r) for r in index.collect()) == [
        ("whole", 10, len(first), "http://h/a#x", "20240501233000", "200", "text/html"),
        ("whole", 10 + len(first + request), len(second), "http://h/b", "20240502003000", "404", None),
    ]
    assert [tuple(r) for r in broken.collect()] == [("broken", len(request))]
