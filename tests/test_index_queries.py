"""Index jobs checked against SQL statements of the same results, run in DuckDB."""

import pytest

from conftest import assert_same_rows, duck_sql
from netsift.plans import archive
from netsift.sources import crawl_index as ci


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_latest_capture_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = archive.latest_capture(spark, root).toPandas()
    want = duck_sql(root, ci.LATEST_CAPTURE_SQL)
    assert len(got) > 0
    assert_same_rows(got, want[got.columns.tolist()], ["crawl", "url"])


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_host_capture_stats_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = archive.host_capture_stats(spark, root).toPandas()
    want = duck_sql(root, ci.HOST_CAPTURE_STATS_SQL)
    assert_same_rows(got, want[got.columns.tolist()], ["crawl", "host"])


def test_latest_capture_keeps_greatest_seq_and_counts_repeats(spark):
    # made-up index lines: a repeated line, a late smaller seq and unusable ranges
    rows = [
        (5, "c1", "https://a.example/x", "20240101000000", "200", "text/html", "f1", "10", "5"),
        (5, "c1", "https://a.example/x", "20240101000000", "200", "text/html", "f1", "10", "5"),
        (3, "c1", "https://a.example/x", "20240102000000", "200", "text/html", "f0", "1", "5"),
        (9, "c1", "https://a.example/x", "20240103000000", "404", "text/html", "f2", "1", "5"),
        (8, "c1", "https://a.example/x", "20240103000000", "200", None, "f2", "-1", "5"),
        (7, "c1", "https://a.example/x", "20240103000000", "200", None, "f2", "1", "0"),
        (1, "c2", "http://A.example/x", "20240103000000", "200", None, "f3", "0", "7"),
    ]
    schema = ("seq long, crawl string, url string, timestamp string, status string, mime string, "
              "filename string, offset string, length string")
    got = {(r.crawl, r.url): r for r in ci.latest_capture(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {("c1", "https://a.example/x"), ("c2", "http://A.example/x")}
    first = got[("c1", "https://a.example/x")]
    assert (first.seq, first.offset, first.length, first.n_lines) == (5, 10, 5, 3)
    assert got[("c2", "http://A.example/x")].offset == 0


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_archive_keyword_search_matches_brute_force(spark, request, folder):
    import re
    from urllib.parse import quote, unquote

    import pyarrow.parquet as pq

    from netsift.plans import pages
    from netsift.sources.tables import table_path

    root = request.getfixturevalue(folder)
    keywords = list(dict.fromkeys(archive.DEFAULT_KEYWORDS))
    encoded = [quote(k, safe="") for k in keywords]

    def plain(v):
        return v is not None and re.fullmatch(r"[0-9]+", v) is not None and int(v) < 2 ** 63

    best = {}
    for r in pq.read_table(table_path(root, "snapshots"),
                           columns=["snap_id", "url", "fetched_at", "status", "html"]).to_pylist():
        if r["status"] == 200 and r["html"]:
            key = (r["fetched_at"], r["snap_id"])
            if r["url"] not in best or key > best[r["url"]][0]:
                best[r["url"]] = (key, r["snap_id"])
    winners = {}
    for r in pq.read_table(table_path(root, "crawl_index")).to_pylist():
        ok = (r["status"] == "200" and plain(r["offset"]) and plain(r["length"])
              and any(e in r["url"] for e in encoded) and r["url"] in best)
        if ok:
            k = (r["crawl"], r["url"])
            if k not in winners or r["seq"] > winners[k]["seq"]:
                winners[k] = r
    texts = {r.snap_id: r.text for r in pages.page_text(spark, root).collect()}
    want = set()
    for (crawl, url), r in winners.items():
        text = (texts.get(best[url][1]) or "").casefold()
        for kw in keywords:
            if kw.casefold() in text:
                want.add((crawl, unquote(url, errors="replace"), kw, r["timestamp"]))
    got = {tuple(r) for r in archive.archive_keyword_search(spark, root).collect()}
    assert got == want
