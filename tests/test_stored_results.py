"""Results over the stored tables, against plain Python over the same rows."""

import hashlib
import json
import math
import os
import re
from collections import defaultdict
from urllib.parse import quote

import numpy as np
import pyarrow.parquet as pq
import pytest

from netsift.operators import crawl as cr
from netsift.plans import archive, terms, wiki


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _parsed(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def responses(sf_small):
    rows = [r | {"json": _parsed(r["response"]), "name": r["name"]} for r in _rows(sf_small, "wiki_responses")]
    return [r for r in rows if r["json"] is not None]


def _first_present(response):
    pages = {k: p for k, p in response.get("query", {}).get("pages", {}).items() if "missing" not in p}
    return pages[min(pages, key=int)] if pages else {}


def _latest(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["resp_id"])):
        out[key(r)] = r["json"]
    return out


def test_query_pages(spark, sf_small, responses):
    expected = []
    for r in responses:
        for key, p in (r["json"].get("query", {}).get("pages", {}) if r["api"] == "query" else {}).items():
            titles = lambda name: [x["title"] for x in p.get(name) or []]
            rest = (None,) * 5 if "missing" in p else (p.get("pageid"), p.get("title"), p.get("extract"), titles("images"), titles("links"))
            expected.append((r["resp_id"], r["name"], key, "missing" in p, *rest))
    got = [(r.resp_id, r.name, r.page_key, r.missing, r.pageid, r.title, r.extract, r.images, r.links) for r in wiki.scan_wiki_responses(spark, sf_small).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(x[3] for x in got)


def test_wiki_links(spark, sf_small, responses):
    expected = set()
    for r in responses:
        parse = r["json"].get("parse") if r["api"] == "parse" else None
        for pos, link in enumerate([x for x in parse["links"] if x["ns"] == 0] if parse else []):
            expected.add((r["resp_id"], r["name"].strip(), r["lang"], parse["title"], pos, link["*"]))
    assert {tuple(r) for r in wiki.wiki_links(spark, sf_small).collect()} == expected


def test_federated_lookup(spark, sf_small, responses):
    key = lambda r: (r["name"].strip(), r["lang"])
    parse, query, search = (_latest([r for r in responses if r["api"] == api], key) for api in ("parse", "query", "entity_search"))
    expected = {}
    for k in {key(r) for r in _rows(sf_small, "wiki_responses")}:
        article, page, hits = parse.get(k, {}).get("parse"), _first_present(query.get(k, {})), search.get(k, {}).get("search")
        links = sum(x["ns"] == 0 for x in article["links"]) if article else None
        image = next((x["title"] for x in page.get("images") or []), None)
        first = hits[0]["label"] if hits else None
        expected[k] = (article and article["title"], links, page.get("extract"), image, None if hits is None else [h["id"] for h in hits], first)
    assert {(r.name, r.lang): tuple(r)[2:] for r in wiki.federated_lookup(spark, sf_small).collect()} == expected


def test_daily_media(spark, sf_mid):
    rows = [r | {"json": _parsed(r["response"])} for r in _rows(sf_mid, "wiki_responses") if r["api"] == "query"]
    rows = [r for r in rows if r["json"] is not None and re.fullmatch(r"POTD/\d{4}-\d\d-\d\d", r["name"].strip())]
    expected = {}
    for day, response in _latest(rows, lambda r: r["name"].strip()[5:]).items():
        page = _first_present(response)
        images = page.get("images") or []
        file = images[0]["title"].replace(" ", "_")[5:] if images else None
        h = hashlib.md5(file.encode()).hexdigest() if file else None
        expected[day] = (file, file and f"{h[0]}/{h[:2]}/{file}", page.get("extract"))
    assert {str(r.day): (r.file, r.media_path, r.caption) for r in wiki.daily_media(spark, sf_mid).collect()} == expected
    assert expected


def test_crawl_takes_the_least_of_equally_short_paths(spark):
    s, a, b, c, d = (f"https://h.example/{x}" for x in ("s", "a/", "b", "c", "d"))
    links = spark.createDataFrame([(s, 0, b), (s, 2, a), (a, 0, c), (b, 5, c), (c, 1, d), (c, 2, s)], "url string, pos int, target string")
    fetched = spark.createDataFrame([(x,) for x in (s, a, b, c)], "url string")
    reached = cr.reach(spark.createDataFrame([(s,)], "seed string"), links, fetched, 4).cache()
    got = {r.url: (r.hops, r.path, r.positions, r.fetched) for r in reached.collect()}
    assert got == {s: (0, [s], [], True), a: (1, [s, a], [2], True), b: (1, [s, b], [0], True), c: (2, [s, b, c], [0, 5], True), d: (3, [s, b, c, d], [0, 5, 1], False)}
    assert cr.reach(spark.createDataFrame([(s,)], "seed string"), links, fetched, 3).count() == 4

    files = [(c, i, f"https://h.example/f{i}.pdf") for i in range(4)] + [(b, 1, "https://h.example/f0.pdf"), (b, 9, "https://h.example/x.pdf")]
    pdfs = spark.createDataFrame(files, "url string, pos int, target string")
    chosen = [(r.order_no, r.page_url, r.pos) for r in cr.quota_links(reached, pdfs, 3, 4).orderBy("order_no").collect()]
    assert chosen == [(1, b, 1), (2, b, 9), (3, c, 0), (4, c, 1)]
    paths = {(r.pdf_path, r.txt_path) for r in cr.archive_paths(reached, pdfs.filter("target like '%x.pdf'")).collect()}
    assert paths == {("s/b/x.pdf", "s/b/x.txt")}


def test_term_profiles(spark, sf_small):
    nouns = defaultdict(set)
    for r in _rows(sf_small, "lexicon"):
        if r["pos"] in ("NOUN", "PROPN"):
            nouns[r["form"]].add(r["lemma"])
    lemmas = lambda text: {x for t in re.findall(r"\w+", text.lower()) for x in nouns.get(t, ())}
    from netsift.plans import pages

    texts = {r.url: lemmas(r.text) for r in pages.page_text_corpus(spark, sf_small).select("url", "text").collect()}
    wanted = {t: lemmas(t) for t in {r["term"].strip().lower() for r in _rows(sf_small, "terms")} if t}
    matches = {(u, t): len(have & need) for u, have in texts.items() for t, need in wanted.items() if have & need}
    assert {(r.url, r.term): r.n_shared for r in terms.dictionary_match(spark, sf_small).collect()} == matches

    results = defaultdict(list)
    for r in _rows(sf_small, "search_results"):
        results[r["grp"]].append(r["url"])
    order = sorted(wanted, key=str.encode)
    expected = {g: [sum((u, t) in matches for u in urls) / len(urls) for t in order] for g, urls in results.items()}
    matrix = {r.grp: (r.terms, r.freqs) for r in terms.frequency_matrix(spark, sf_small).collect()}
    assert matrix.keys() == expected.keys()
    assert all(matrix[g][0] == order and matrix[g][1] == pytest.approx(expected[g]) for g in expected)

    groups = sorted(expected)
    centred = np.array([expected[g] for g in groups])
    centred -= centred.mean(0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    axes *= np.sign(axes[np.arange(2), np.abs(axes).argmax(1)])[:, None]
    got = {r.grp: (r.pc1, r.pc2) for r in terms.pca_project(spark, sf_small).collect()}
    assert np.allclose(np.abs([got[g] for g in groups]), np.abs(centred @ axes.T), atol=1e-6)


def test_url_keywords(spark, sf_small):
    words = list(archive.DEFAULT_KEYWORDS)
    rows = [(r["seq"], r["url"], [w for w in words if quote(w, safe="") in r["url"]]) for r in _rows(sf_small, "crawl_index")]
    got = [(r.seq, r.url, r.matched) for r in archive.url_keyword_filter(spark, sf_small).collect()]
    assert sorted(got) == sorted(r for r in rows if r[2])
