"""Crawl URL index: typed lines, quarantine, latest capture and host statistics.

The index is the largest table and is skewed: one URL holds about a tenth of
all lines and one host far more.  Every aggregate here is therefore an
ordinary ``groupBy`` with partial (map-side) aggregation, so a hot key is
folded to one row per task before the shuffle, and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.functions.urls import (
    decode_path_style,
    encode_keyword,
    host,
    is_plain_nonneg_int,
    strip_http,
)

INDEX_COLUMNS = ["crawl", "seq", "url", "timestamp", "captured_at", "status", "mime",
                 "filename", "offset", "length"]


def range_ok() -> Column:
    return is_plain_nonneg_int("offset") & is_plain_nonneg_int("length")


def range_error() -> Column:
    """Why a line's byte range is unusable, or null."""
    off_ok = is_plain_nonneg_int("offset")
    len_ok = is_plain_nonneg_int("length")
    return (
        F.when(~off_ok & ~len_ok, F.lit("bad_offset_and_length"))
        .when(~off_ok, F.lit("bad_offset"))
        .when(~len_ok, F.lit("bad_length"))
    )


def usable_line() -> Column:
    """Status '200' and a plain non-negative integer offset and length."""
    return (F.col("status") == "200") & range_ok()


def typed_lines(index: DataFrame) -> DataFrame:
    """Index lines with typed status, offsets and capture time (text kept)."""
    return index.select(
        "crawl", "seq", "url", "timestamp",
        F.try_to_timestamp(F.concat("timestamp", F.lit("+0000")), F.lit("yyyyMMddHHmmssXX")).alias("captured_at"),
        (F.col("status")).try_cast("int").alias("status"),
        "mime", "filename",
        (F.col("offset")).try_cast("bigint").alias("offset"),
        (F.col("length")).try_cast("bigint").alias("length"),
    )


def scan_crawl_index(index: DataFrame, url_prefix: str, crawls: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Lines of the chosen crawls (default all) under ``url_prefix``: ``(good, quarantine)``.

    The crawl filter is an ``isin`` on the partition column, so a table stored
    partitioned by crawl is pruned to the chosen crawls; the prefix test is a
    ``startswith`` on the URL without its scheme.  Quarantined lines carry a
    ``reason``.
    """
    chosen = index.filter(strip_http("url").startswith(url_prefix))
    if crawls is not None:
        chosen = chosen.filter(F.col("crawl").isin(*crawls))
    flagged = chosen.withColumn("reason", range_error())
    good = typed_lines(flagged.filter(F.col("reason").isNull())).select(*INDEX_COLUMNS)
    bad = flagged.filter(F.col("reason").isNotNull())
    return good, bad


def latest_capture(index: DataFrame) -> DataFrame:
    """Last usable line per ``(crawl, url)`` in index order, with the usable count.

    Usable: status '200', plain integer offset and length >= 0, length > 0.
    ``max_by`` over a struct keeps the aggregate partial, so the hot URL is
    reduced in every task before the shuffle.
    """
    usable = index.filter(usable_line()).filter((F.col("length")).try_cast("bigint") > 0)
    best = F.max_by(
        F.struct("seq", "timestamp", "filename", "offset", "length"), F.col("seq")
    )
    return (
        usable.groupBy("crawl", "url")
        .agg(best.alias("w"), F.count(F.lit(1)).alias("n_lines"))
        .select(
            "crawl", "url", "w.seq", "w.timestamp", "w.filename",
            F.col("w.offset").cast("bigint").alias("offset"),
            F.col("w.length").cast("bigint").alias("length"),
            "n_lines",
        )
    )


def host_capture_stats(index: DataFrame) -> DataFrame:
    """Per crawl and host: lines, distinct URLs, usable and bad-range lines, time span."""
    lines = index.select(
        "crawl", host("url").alias("host"), "url", "timestamp",
        usable_line().alias("ok"), (~range_ok()).alias("bad"),
    )
    return (
        lines.groupBy("crawl", "host")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("url").alias("urls"),
            F.count_if("ok").alias("usable"),
            F.count_if("bad").alias("bad_range"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .select(
            "crawl", "host", "lines", "urls", "usable", "bad_range",
            (F.col("usable") / F.col("lines")).alias("ok_share"), "first", "last",
        )
    )


def keyword_matches(url: Column, keywords: list[str]) -> Column:
    """Keywords, in parameter order, whose percent-encoded form occurs in ``url``."""
    pairs = F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(encode_keyword(k)).alias("e")) for k in keywords
    ])
    hits = F.filter(pairs, lambda p: F.instr(url, p["e"]) > 0)
    return F.transform(hits, lambda p: p["k"])


def url_keyword_filter(index: DataFrame, keywords: list[str]) -> DataFrame:
    """Index lines whose URL holds any percent-encoded keyword, with the matches."""
    if not keywords:
        return index.select("seq", "crawl", "url", F.array().cast("array<string>").alias("matched")).limit(0)
    return (
        index.select("seq", "crawl", "url", keyword_matches(F.col("url"), keywords).alias("matched"))
        .filter(F.size("matched") > 0)
    )


def decode_urls(index: DataFrame) -> DataFrame:
    """Every distinct URL with its path-style percent-decoding."""
    return index.select("url").distinct().select("url", decode_path_style("url").alias("decoded"))


# The last usable line per crawl and URL, stated in SQL over the raw table.
LATEST_CAPTURE_SQL = """
WITH usable AS (
  SELECT * FROM crawl_index
  WHERE status = '200'
    AND regexp_matches("offset", '^[0-9]+$') AND TRY_CAST("offset" AS BIGINT) IS NOT NULL
    AND regexp_matches(length, '^[0-9]+$') AND TRY_CAST(length AS BIGINT) IS NOT NULL
    AND TRY_CAST(length AS BIGINT) > 0
)
SELECT crawl, url, max(seq) AS seq,
       arg_max(timestamp, seq) AS timestamp,
       arg_max(filename, seq) AS filename,
       CAST(arg_max("offset", seq) AS BIGINT) AS "offset",
       CAST(arg_max(length, seq) AS BIGINT) AS length,
       CAST(count(*) AS BIGINT) AS n_lines
FROM usable GROUP BY crawl, url
"""

# Per crawl and host counts of index lines, in SQL.
HOST_CAPTURE_STATS_SQL = """
WITH l AS (
  SELECT crawl, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)) AS host,
         url, timestamp,
         (regexp_matches("offset", '^[0-9]+$') AND TRY_CAST("offset" AS BIGINT) IS NOT NULL
          AND regexp_matches(length, '^[0-9]+$') AND TRY_CAST(length AS BIGINT) IS NOT NULL) AS rok,
         status
  FROM crawl_index
)
SELECT crawl, host, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT url) AS BIGINT) AS urls,
       CAST(count(*) FILTER (WHERE status = '200' AND coalesce(rok, false)) AS BIGINT) AS usable,
       CAST(count(*) FILTER (WHERE NOT coalesce(rok, false)) AS BIGINT) AS bad_range,
       CAST(count(*) FILTER (WHERE status = '200' AND coalesce(rok, false)) AS DOUBLE) / count(*) AS ok_share,
       min(timestamp) AS first, max(timestamp) AS last
FROM l GROUP BY crawl, host
"""
