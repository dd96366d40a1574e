"""Media paths and image splits against direct statements of their rules."""

import hashlib

import pytest
from pyspark.sql import functions as F

from netsift.operators import images as im
from netsift.plans import wiki


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_hashed_media_url_rule(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = wiki.hashed_media_url(spark, root).collect()
    for r in rows:
        h = hashlib.md5(r.file.encode("utf-8")).hexdigest()
        assert r.path == f"{h[0]}/{h[:2]}/{r.file}"
        assert " " not in r.file


def test_exact_split_sizes_and_stability(spark):
    for n, p in ((7, 0.8), (1, 0.8), (0, 0.5), (1000, 0.3), (333, 1.0), (50, 0.0)):
        # made-up row ids
        rows = spark.range(n).select(F.col("id").alias("snap_id"))
        first = {r.snap_id: r.split for r in im.exact_split(rows, "snap_id", p, "7").collect()}
        assert len(first) == n
        assert sum(1 for s in first.values() if s == "train") == int(n * p)
        again = {r.snap_id: r.split for r in im.exact_split(rows.repartition(5), "snap_id", p, "7").collect()}
        assert again == first


def test_media_path_example(spark):
    from netsift.sources import wiki as wk

    df = spark.createDataFrame([("File:Blue heron.jpg",)], "title string")
    row = df.select(wk.media_file(F.col("title")).alias("file")).select(
        "file", wk.media_path(F.col("file")).alias("path")
    ).first()
    assert (row.file, row.path) == ("Blue_heron.jpg", "a/a1/Blue_heron.jpg")


def test_resolution_filter_bounds(spark):
    # made-up image sizes at and around the bounds
    sizes = [(1, 99, 100), (2, 100, 100), (3, 4000, 4000), (4, 4000, 4001), (5, None, 500), (6, 2000, 99)]
    df = spark.createDataFrame(
        [(i, f"https://img.test/{i}.png", "png", w, h) for i, w, h in sizes],
        "snap_id long, url string, format string, width int, height int",
    )
    got = sorted(r.snap_id for r in im.resolution_filter(df, (100, 100), (4000, 4000)).collect())
    assert got == [2, 3]


def test_asset_name_examples(spark):
    # made-up image URLs and detected formats
    cases = [
        ("https://h.example/a%20b+c.jpg?x=1", "JPEG", "a b+c.jpeg"),
        ("https://h.example/dir/photo.v2.PNG#top", "PNG", "photo.v2.png"),
        ("https://h.example/img/noext", "WEBP", "noext.webp"),
        ("https://h.example/%D1%84%D0%BE%D1%82%D0%BE.gif", "GIF", "фото.gif"),
    ]
    df = spark.createDataFrame([(u, f) for u, f, _ in cases], "url string, format string")
    got = [r.n for r in df.select(im.asset_name(F.col("url"), F.col("format")).alias("n")).collect()]
    assert got == [n for _, _, n in cases]


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_enumerate_assets_numbering(spark, request, folder):
    from netsift.plans import pages

    root = request.getfixturevalue(folder)
    rows = pages.enumerate_assets(spark, root).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r.url, []).append(r)
    for url, items in by_page.items():
        items.sort(key=lambda r: r.idx)
        assert [r.idx for r in items] == list(range(1, len(items) + 1))
        assert [r.video_url for r in items] == sorted({r.video_url for r in items})
        for r in items:
            assert r.file_name.startswith(f"video_{r.idx}_")
            ext = r.video_url.split("?", 1)[0].split("#", 1)[0].rsplit("/", 1)[-1]
            ext = ext.rsplit(".", 1)[1] if "." in ext else "mp4"
            assert r.file_name.endswith("." + ext)
