"""Jobs over the crawl URL index: typed scan, latest captures, host statistics
and the archive keyword search.

The keyword search reads the index once, prunes it to the chosen prefix,
keyword-bearing URLs and usable byte ranges before any join, finds page
bodies by a semi join on URL, and parses only the winning pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.urls import decode_path_style, strip_http
from netsift.operators.html import parse_pages
from netsift.operators.text import case_fold
from netsift.sources import archive_files as af
from netsift.sources import crawl_index as ci
from netsift.sources.snapshots import place, rows_at, usable_page
from netsift.sources.tables import read_table

# Default search: the whole archive, for words that occur in its URL paths.
DEFAULT_PREFIX = ""
DEFAULT_KEYWORDS = ("пёчимипо", "феды", "потулижа", "нимиреёл", "ru/p")


def _index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_index")


def scan_crawl_index(spark: SparkSession, root: str, url_prefix: str = DEFAULT_PREFIX,
                     crawls: list[str] | None = None) -> DataFrame:
    """Typed index lines of the chosen crawls (default all) under a prefix (bad ranges set apart)."""
    index = _index(spark, root)
    good, _bad = ci.scan_crawl_index(index, url_prefix, crawls)
    return good


def index_quarantine(spark: SparkSession, root: str, url_prefix: str = DEFAULT_PREFIX,
                     crawls: list[str] | None = None) -> DataFrame:
    """Index lines with an unusable byte range, with the reason."""
    index = _index(spark, root)
    return ci.scan_crawl_index(index, url_prefix, crawls)[1]


def latest_capture(spark: SparkSession, root: str) -> DataFrame:
    """Last usable index line per crawl and URL."""
    return ci.latest_capture(_index(spark, root))


def host_capture_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl and host: lines, URLs, usable captures and time span."""
    return ci.host_capture_stats(_index(spark, root))


def url_keyword_filter(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Index lines whose URL holds a percent-encoded keyword."""
    return ci.url_keyword_filter(_index(spark, root), list(keywords))


def decode_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct archived URL with its display decoding."""
    return ci.decode_urls(_index(spark, root))


def archive_keyword_search_df(index: DataFrame, snapshots: DataFrame, url_prefix: str,
                              keywords) -> tuple[DataFrame, DataFrame]:
    """``(hits, quarantine)`` of the archive keyword search.

    Qualifying lines: under the prefix, status '200', usable byte range, URL
    holding an encoded keyword.  The body of a URL is its latest usable
    snapshot; per (crawl, url) the line of greatest seq wins; every distinct
    keyword is then looked for, case-folded, in the page text.
    """
    kws = list(dict.fromkeys(keywords))
    under = index.filter(strip_http("url").startswith(url_prefix))
    flagged = under.withColumn("reason", ci.range_error())
    quarantine = flagged.filter(F.col("reason").isNotNull())
    lines = (
        flagged.filter(F.col("reason").isNull() & (F.col("status") == "200"))
        .filter(F.size(ci.keyword_matches(F.col("url"), kws)) > 0)
        .select("crawl", "url", "seq", "timestamp")
    )
    # Pick each URL's body by its light columns first; the markup is read
    # again only for the winning snapshots, which are parsed once.
    usable = snapshots.filter(usable_page()).select("snap_id", "url", "fetched_at", place().alias("at"))
    best = (
        usable.join(lines.select("url").distinct(), "url", "left_semi")
        .groupBy("url")
        .agg(F.max_by(F.struct("snap_id", "at"), F.struct("fetched_at", "snap_id")).alias("best"))
        .select("url", "best.*")
    )
    winners = (
        lines.join(best, "url")
        .groupBy("crawl", "url")
        .agg(F.max_by(F.struct("timestamp", "snap_id", "at"), F.col("seq")).alias("w"))
        .select("crawl", "url", "w.timestamp", "w.snap_id", "w.at")
    )
    bodies = rows_at(snapshots, winners.select("at.*")).select("snap_id", "html")
    texts = parse_pages(bodies, elements=False).withColumn("folded", case_fold(F.col("text")))
    kw_arr = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(k.casefold()).alias("f")) for k in kws])
    found = texts.select(
        "snap_id",
        F.explode(F.filter(kw_arr, lambda p: F.instr(F.col("folded"), p["f"]) > 0)).alias("p"),
    ).select("snap_id", F.col("p.k").alias("keyword"))
    hits = winners.join(found, "snap_id").select(
        "crawl", decode_path_style("url").alias("url"), "keyword", "timestamp"
    )
    return hits, quarantine


def archive_keyword_search(spark: SparkSession, root: str, url_prefix: str = DEFAULT_PREFIX,
                           keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Keywords found in the latest usable capture of each archived URL, per crawl."""
    return archive_keyword_search_df(
        _index(spark, root), read_table(spark, root, "snapshots"), url_prefix, keywords
    )[0]


def write_keyword_hits(hits: DataFrame, path: str) -> None:
    """Write search hits as Parquet partitioned by crawl."""
    hits.write.mode("overwrite").partitionBy("crawl").parquet(path)


def read_archive_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The page body behind every index line, from its byte range in the stored archive files."""
    return af.archive_bodies(_index(spark, root), read_table(spark, root, "archive_files"))


def build_archive_index(spark: SparkSession, root: str) -> DataFrame:
    """URL index of the stored archive files: where each response record lies and what it captured."""
    return af.archive_index(read_table(spark, root, "archive_files"))[0]
