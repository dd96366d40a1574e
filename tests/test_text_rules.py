"""Keyword hits and name cleaning against direct Python statements of their rules."""

import re

import pyarrow.parquet as pq
import pytest

from netsift.plans import pages
from netsift.sources.tables import table_path


def _latest_usable(root):
    rows = pq.read_table(table_path(root, "snapshots"), columns=["snap_id", "url", "fetched_at", "status", "html"]).to_pylist()
    best = {}
    for r in rows:
        if r["status"] == 200 and r["html"]:
            key = (r["fetched_at"], r["snap_id"])
            if r["url"] not in best or key > best[r["url"]][0]:
                best[r["url"]] = (key, r["snap_id"])
    return {url: sid for url, (_, sid) in best.items()}


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_keyword_hits_match_casefold(spark, request, folder):
    root = request.getfixturevalue(folder)
    texts = {r.snap_id: r.text for r in pages.page_text(spark, root).collect()}
    keywords = list(dict.fromkeys(pages.DEFAULT_KEYWORDS + ("", "STRASSE")))
    want = {
        (url, kw, sid)
        for url, sid in _latest_usable(root).items()
        for kw in keywords
        if kw.casefold() in (texts.get(sid) or "").casefold()
    }
    got = {(r.url, r.keyword, r.snap_id) for r in pages.keyword_hits(spark, root, keywords).collect()}
    assert got == want


def _clean(name):
    name = re.sub(r" \(стр.\)", "", name)
    name = name.replace("ё", "е").replace("Ё", "Е").replace("C", "С").replace("c", "с")
    return name.strip()
