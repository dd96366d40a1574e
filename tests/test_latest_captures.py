"""The latest capture of a URL, read from where it is stored."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from netsift.sources import crawl_index as ci
from netsift.sources import snapshots as sn
from netsift.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 1, 1)


def _captures(n=400):
    """Made-up captures: many of one URL, equal times, failures and empty pages."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        url = "hot" if i % 3 else f"u{rng.randrange(60)}"
        html = rng.choice([f"<p>{i}", f"<p>{i}", "", None])
        rows.append((i, url, DAY + dt.timedelta(hours=rng.randrange(50)), rng.choice([200, 200, 404]), None, html, rng.choice([None, bytearray(b"x")])))
    return rows


def _latest(rows, ok):
    best = {}
    for r in rows:
        if r[3] == 200 and ok(r) and (r[1] not in best or (r[2], r[0]) > (best[r[1]][2], best[r[1]][0])):
            best[r[1]] = r
    return {(r[1], r[0], r[5]) for r in best.values()}


@pytest.fixture()
def stored(spark, workdir):
    path = f"{workdir}/snapshots.parquet"
    spark.createDataFrame(_captures(), SCHEMAS["snapshots"]).repartition(5).write.parquet(path)
    return spark.read.schema(SCHEMAS["snapshots"]).parquet(path)


def _found(df):
    return {(r.url, r.snap_id, r.html) for r in df.collect()}


def test_latest_of_stored_and_of_other_frames(spark, stored):
    rows = _captures()
    pages, fetches = _latest(rows, lambda r: r[5]), _latest(rows, lambda r: r[5] or r[6] is not None)
    other = spark.createDataFrame(rows, SCHEMAS["snapshots"])
    assert sn.has_places(stored.filter("status = 200")) and not sn.has_places(other)
    for df in (stored, other):
        assert _found(sn.latest_pages(df)) == pages
        assert _found(sn.latest_successful(df)) == fetches
        some = df.filter("url = 'hot' or url = 'u7'").select("url")
        assert _found(sn.latest_pages(df, among=some)) == {r for r in pages if r[0] in ("hot", "u7")}


def test_places_read_in_turns(stored):
    places = stored.filter("snap_id % 7 = 0").select(sn.place().alias("at")).select("at.*")
    found = sn.rows_at(stored, places, turn_bytes=2 * sn.BITMAP_BYTES).collect()
    assert sorted(r.snap_id for r in found) == list(range(0, 400, 7))


def test_no_exchange_carries_bodies(spark, stored):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sn.latest_successful(stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"Exchange (hash|range|round)", plan)


def test_capture_times_are_utc_in_any_session(spark):
    index = spark.createDataFrame([("20240310023000",), ("20240101000000",), ("2024",), (None,)], "timestamp string")
    for name in ("crawl", "seq", "url", "status", "mime", "filename", "offset", "length"):
        index = index.withColumn(name, F.lit("1"))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = ci.typed_lines(index).select(F.unix_seconds("captured_at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    utc = lambda *x: int(dt.datetime(*x, tzinfo=dt.timezone.utc).timestamp())
    assert [r[0] for r in got] == [utc(2024, 3, 10, 2, 30), utc(2024, 1, 1), None, None]
