"""Link extraction and URL functions against the standard library's statement of the rules."""

from urllib.parse import unquote, urljoin

import pyarrow.parquet as pq
import pytest

from netsift.plans import archive, pages
from netsift.sources.tables import table_path


def _resolve(base, href):
    if href == "":
        return base.split("#", 1)[0]
    return urljoin(base, href)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_resolve_url_matches_urljoin(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = pages.resolve_url(spark, root).collect()
    assert rows
    bad = [(r.base, r.href, r.target, _resolve(r.base, r.href)) for r in rows
           if r.target != _resolve(r.base, r.href)]
    assert bad == []


def test_resolve_url_rfc_examples(spark):
    from netsift.operators.html import resolve_reference

    base = "http://a/b/c/d;p?q"
    # the normal and abnormal examples of RFC 3986 section 5.4
    examples = {
        "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/",
        "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y",
        "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s", ";x": "http://a/b/c/;x",
        ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../g": "http://a/b/g",
        "../..": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
        "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g",
        "./../g": "http://a/b/g", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
    }
    for href, want in examples.items():
        assert resolve_reference(base, href) == want, href


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_pdf_and_subpage_links_filter_page_links(spark, request, folder):
    root = request.getfixturevalue(folder)
    links = pages.page_links(spark, root).collect()
    want_pdf = {(r.snap_id, r.pos, r.href, r.target) for r in links if r.href.endswith(".pdf")}
    want_sub = {(r.snap_id, r.pos, r.href, r.target) for r in links
                if "." not in r.href and "\n" not in r.href and "\r" not in r.href}
    got_pdf = {tuple(r) for r in pages.pdf_links(spark, root).collect()}
    got_sub = {tuple(r) for r in pages.subpage_links(spark, root).collect()}
    assert got_pdf == want_pdf and got_sub == want_sub


def test_decode_urls_matches_unquote(spark, sf_small):
    urls = set(pq.read_table(table_path(sf_small, "crawl_index"), columns=["url"]).column("url").to_pylist())
    got = {r.url: r.decoded for r in archive.decode_urls(spark, sf_small).collect()}
    assert set(got) == urls
    assert got == {u: unquote(u, errors="replace") for u in urls}


def test_decode_urls_odd_escapes(spark):
    from pyspark.sql import functions as F

    from netsift.functions.urls import decode_path_style

    # made-up URLs: malformed escapes, '+', an invalid UTF-8 byte, mixed-case hex
    urls = ["http://x.test/%D0%BF%d1%80+a", "http://x.test/%zz%", "http://x.test/%FF%41", "http://x.test/100%"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.d for r in df.select(decode_path_style(F.col("url")).alias("d")).collect()]
    assert got == [unquote(u, errors="replace") for u in urls]


class _TextOnly:
    """Text nodes of a page outside script and style, by the standard library parser."""

    def __init__(self, html):
        from html.parser import HTMLParser

        parts, skip = [], []

        class P(HTMLParser):
            def handle_starttag(self, tag, attrs):
                if tag in ("script", "style"):
                    skip.append(tag)

            def handle_endtag(self, tag):
                if skip and skip[-1] == tag:
                    skip.pop()

            def handle_data(self, data):
                if not skip:
                    parts.append(data)

        p = P(convert_charrefs=True)
        p.feed(html)
        p.close()
        self.text = "".join(parts)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_page_text_matches_standard_parser(spark, request, folder):
    root = request.getfixturevalue(folder)
    html = {r["snap_id"]: r["html"] for r in pq.read_table(
        table_path(root, "snapshots"), columns=["snap_id", "html"]).to_pylist() if r["html"] is not None}
    got = {r.snap_id: r.text for r in pages.page_text(spark, root).collect()}
    assert set(got) == set(html)
    mismatched = [sid for sid, h in html.items() if got[sid] != _TextOnly(h).text]
    assert mismatched == []


def _first_alt(html):
    from html.parser import HTMLParser

    found = []

    class P(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "img" and not found:
                alt = dict(attrs).get("alt")
                if alt:
                    found.append(alt)

        handle_startendtag = handle_starttag

    p = P(convert_charrefs=True)
    p.feed(html)
    p.close()
    return found[0] if found else None


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_image_caption_matches_standard_parser(spark, request, folder):
    root = request.getfixturevalue(folder)
    html = {r["snap_id"]: r["html"] for r in pq.read_table(
        table_path(root, "snapshots"), columns=["snap_id", "html"]).to_pylist() if r["html"] is not None}
    got = {r.snap_id: r.caption for r in pages.image_caption(spark, root).collect()}
    assert got == {sid: _first_alt(h) for sid, h in html.items()}


def _pick(srcset, how):
    cands = []
    for i, part in enumerate(srcset.split(",")):
        bits = part.strip().split()
        if not bits:
            continue
        width = None
        if len(bits) > 1 and bits[1].endswith("w") and bits[1][:-1].isdigit():
            width = int(bits[1][:-1])
        cands.append((bits[0], width, i))
    if not cands:
        return None
    if how == "first":
        return cands[0][0]
    return max(cands, key=lambda c: (c[1] if c[1] is not None else -1, -c[2]))[0]


def test_pick_srcset_rule(spark, sf_small):
    rows = pages.pick_srcset(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert r.chosen == _pick(r.srcset, r.pick), (r.srcset, r.pick)


def _video_refs(html):
    from html.parser import HTMLParser

    refs = []

    class P(HTMLParser):
        def handle_starttag(self, tag, attrs):
            a = dict(attrs)
            if tag == "a" and a.get("href") is not None and a["href"].endswith((".mp4", ".webm", ".m3u8", ".mpd")):
                refs.append(a["href"])
            if tag == "video" and a.get("src") is not None:
                refs.append(a["src"])

        handle_startendtag = handle_starttag

    p = P(convert_charrefs=True)
    p.feed(html)
    p.close()
    return refs


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_video_urls_match_standard_parser(spark, request, folder):
    root = request.getfixturevalue(folder)
    snaps = [r for r in pq.read_table(table_path(root, "snapshots"), columns=["snap_id", "url", "html"]).to_pylist()
             if r["html"] is not None]
    want = {(r["snap_id"], r["url"], _resolve(r["url"], h)) for r in snaps for h in _video_refs(r["html"])}
    got = {tuple(r) for r in pages.video_urls(spark, root).collect()}
    assert got == want


def _image_refs(html):
    from html.parser import HTMLParser

    refs, in_picture = [], []

    def first(a, names):
        for n in names:
            if a.get(n):
                return a[n]
        return None

    class P(HTMLParser):
        def handle_starttag(self, tag, attrs):
            a = dict(attrs)
            if tag == "picture":
                in_picture.append(tag)
            v = None
            if tag == "img":
                v = first(a, ("data-src", "src", "data-srcset"))
            elif tag == "source" and in_picture:
                v = first(a, ("data-srcset", "srcset", "src"))
            if v:
                refs.append(_pick(v, "widest"))

        def handle_startendtag(self, tag, attrs):
            self.handle_starttag(tag, attrs)
            if tag == "picture":
                in_picture.pop()

        def handle_endtag(self, tag):
            if tag == "picture" and in_picture:
                in_picture.pop()

    p = P(convert_charrefs=True)
    p.feed(html)
    p.close()
    return [r for r in refs if r is not None]


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_image_urls_match_standard_parser(spark, request, folder):
    root = request.getfixturevalue(folder)
    snaps = [r for r in pq.read_table(table_path(root, "snapshots"), columns=["snap_id", "url", "html"]).to_pylist()
             if r["html"] is not None]
    want = {(r["snap_id"], r["url"], _resolve(r["url"], h)) for r in snaps for h in _image_refs(r["html"])}
    got = {tuple(r) for r in pages.image_urls(spark, root).collect()}
    assert got == want
