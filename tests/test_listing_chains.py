"""Listings followed across their next pages."""

import datetime as dt

from netsift.plans import pages
from netsift.sources.tables import SCHEMAS


def _listing(i, url, items, following):
    """A made-up listing page."""
    body = "".join(f'<li class="item"><a href="/i">{item}</a></li>' for item in items)
    link = f'<a rel="next" href="{following}">on</a>' if following else ""
    return (i, url, dt.datetime(2024, 1, 1), 200, None, f"<ul>{body}</ul>{link}", None)


def _rows(df):
    return sorted(tuple(r) for r in df.select("start_url", "page_no", "pos", "page_url", "item").collect())


def test_long_chain(spark):
    n = 1000
    url = [f"http://a.example/p{i}" for i in range(n)]
    captures = [_listing(i, url[i], [f"item {i}"], url[i + 1] if i + 1 < n else None) for i in range(n)]
    starts = spark.createDataFrame([(url[0],), (url[n - 3],), (url[0],), ("http://a.example/none",)], "start_url string")
    found = pages.follow_pagination_df(spark.createDataFrame(captures, SCHEMAS["snapshots"]), starts)
    want = [(url[s], i - s + 1, 0, url[i], f"item {i}") for s in (0, n - 3) for i in range(s, n)]
    assert _rows(found) == sorted(want)


def test_chains_end_at_missing_and_repeated_pages(spark):
    following = {"s": "a", "a": "b", "b": "c", "c": "a", "own": "own", "lost": "nowhere", "last": None}
    captures = [
        _listing(i, f"http://b.example/{name}", [f"{name}0", f"{name}1"], to and f"/{to}")
        for i, (name, to) in enumerate(following.items())
    ]
    want = []
    for start in following:
        chain, page = [], start
        while page in following and page not in chain:
            chain.append(page)
            page = following[page]
        want += [
            (f"http://b.example/{start}", i + 1, pos, f"http://b.example/{page}", f"{page}{pos}")
            for i, page in enumerate(chain) for pos in range(2)
        ]
    assert _rows(pages.follow_pagination_df(spark.createDataFrame(captures, SCHEMAS["snapshots"]))) == sorted(want)
