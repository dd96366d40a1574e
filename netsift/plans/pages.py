"""Jobs over stored page fetches: text, links, media references and listings.

Each job reads the snapshot table, narrows it to the rows and columns it
needs *before* the page pass (Catalyst cannot push filters through a Python
map), runs the pass once, and does the rest with joins, windows and
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.functions.text import ustrip
from netsift.functions.urls import first_segment, host, last_segment
from netsift.operators import extract as ex
from netsift.operators import images as im
from netsift.operators.html import parse_pages
from netsift.operators.text import clean_terms, keywords_within, ranked_search
from netsift.session import materialize
from netsift.sources.snapshots import has_html, latest_by, latest_pages, latest_successful, usable_page
from netsift.sources.tables import read_table

# Keywords searched for by default in page texts.
DEFAULT_KEYWORDS = ("страсse", "Москва", "район", "STRASSE", "фильм")


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def with_markup(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(F.col("html").isNotNull())


def parse(snaps: DataFrame, elements: bool = True, separator: str = "") -> DataFrame:
    return parse_pages(snaps, elements=elements, separator=separator)


# --- text and links ------------------------------------------------------------------

def page_text_df(snapshots: DataFrame, separator: str = "") -> DataFrame:
    snaps = with_markup(snapshots).select("snap_id", "url", "html")
    return parse(snaps, elements=False, separator=separator)


def page_links_df(snapshots: DataFrame) -> DataFrame:
    snaps = with_markup(snapshots).select("snap_id", "url", "html")
    return ex.page_links(parse(snaps))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of every stored page with markup."""
    return page_text_df(_snapshots(spark, root))


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor of every stored page with raw and resolved target."""
    return page_links_df(_snapshots(spark, root))


def pdf_links(spark: SparkSession, root: str) -> DataFrame:
    """Anchors whose raw href ends in lower-case '.pdf'."""
    return ex.pdf_links(page_links(spark, root)).select("snap_id", "pos", "href", "target")


def subpage_links(spark: SparkSession, root: str) -> DataFrame:
    """Anchors whose raw href has no dot: candidates for a site crawl."""
    return ex.subpage_links(page_links(spark, root)).select("snap_id", "pos", "href", "target")


def resolve_url(spark: SparkSession, root: str) -> DataFrame:
    """Resolved target of every distinct (base, href) pair found in pages."""
    snaps = with_markup(_snapshots(spark, root)).select("snap_id", "url", "html")
    return ex.resolve_pairs(ex.anchors(parse(snaps))).select("base", "href", "target")


def select_elements(spark: SparkSession, root: str, tag: str = "a", classes=(),
                    ancestor_tag: str | None = "li", ancestor_classes=("item",),
                    contains: str | None = None) -> DataFrame:
    """Elements chosen by tag, classes, ancestor and contained text (default: listing items)."""
    snaps = with_markup(_snapshots(spark, root)).select("snap_id", "html")
    return ex.select_elements(parse(snaps), tag, tuple(classes), ancestor_tag,
                              tuple(ancestor_classes), contains)


# --- media references -----------------------------------------------------------------

def image_urls_df(snapshots: DataFrame, pick: str = "widest") -> DataFrame:
    snaps = with_markup(snapshots).select("snap_id", "url", "html")
    return ex.image_urls(parse(snaps), pick)


def image_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct absolute image URLs per page from img and picture source tags."""
    return image_urls_df(_snapshots(spark, root))


def video_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct absolute video URLs per page from video-file anchors and video tags."""
    snaps = with_markup(_snapshots(spark, root)).select("snap_id", "url", "html")
    return ex.video_urls(parse(snaps))


def pick_srcset(spark: SparkSession, root: str) -> DataFrame:
    """The chosen URL of every srcset value in pages, for both picking rules."""
    snaps = with_markup(_snapshots(spark, root)).select("snap_id", "html")
    return ex.pick_srcset_table(parse(snaps))


def image_caption(spark: SparkSession, root: str) -> DataFrame:
    """Alt text of the first image with a non-empty alt, per page."""
    snaps = with_markup(_snapshots(spark, root)).select("snap_id", "html")
    return ex.image_caption(parse(snaps))


def heading_lists(spark: SparkSession, root: str) -> DataFrame:
    """District list members paired with the nearest heading anchor before their list."""
    snaps = with_markup(_snapshots(spark, root)).filter(
        F.col("html").contains("entry")
    ).select("snap_id", "html")
    return ex.heading_lists(parse(snaps))


def enumerate_assets_df(snapshots: DataFrame) -> DataFrame:
    pages = latest_pages(snapshots)
    parsed = parse(pages.select("snap_id", "url", "html"))
    videos = ex.video_urls(parsed, ex.page_title().alias("title"))
    order = Window.partitionBy("url").orderBy("video_url")
    seg = last_segment("video_url")
    ext = F.regexp_extract(seg, r"\.([^.]*)$", 1)
    ext = F.when(F.length(ext) > 0, ext).otherwise(F.lit("mp4"))
    title = ustrip(F.coalesce("title", F.lit("")))
    title = F.when(F.length(title) > 0, title).otherwise(F.lit("video"))
    return (
        videos.withColumn("idx", F.row_number().over(order).cast("int"))
        .select(
            "url", "idx", "video_url",
            F.concat(F.lit("video_"), F.col("idx").cast("string"), F.lit("_"), title, F.lit("."), ext)
            .alias("file_name"),
        )
    )


def enumerate_assets(spark: SparkSession, root: str) -> DataFrame:
    """Videos of each page numbered from 1 by URL, with their file names."""
    return enumerate_assets_df(_snapshots(spark, root))


# --- stored images ---------------------------------------------------------------------

def image_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Format, width and height of every stored body, from its header bytes."""
    return im.image_metadata(_snapshots(spark, root))


def resolution_filter(spark: SparkSession, root: str, lo=(100, 100), hi=(4000, 4000)) -> DataFrame:
    """Stored images within inclusive size bounds."""
    return im.resolution_filter(image_metadata(spark, root), lo, hi)


def asset_name(spark: SparkSession, root: str) -> DataFrame:
    """File name of every stored image: decoded URL stem plus detected extension."""
    meta = image_metadata(spark, root).filter(F.col("format").isNotNull())
    return meta.select("snap_id", "url", im.asset_name(F.col("url"), F.col("format")).alias("name"))


def train_val_split(spark: SparkSession, root: str, p: float = 0.8, seed: str = "0") -> DataFrame:
    """Stored in-bounds images split into train and val with exact sizes."""
    rows = resolution_filter(spark, root).select("snap_id", "url")
    return im.exact_split(rows, "snap_id", p, seed).select("snap_id", "url", "split")


def image_candidates(snapshots: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Per referenced image URL: its latest status-200 stored body and header fields."""
    refs = (references or image_urls_df(snapshots)).select(F.col("image_url").alias("url"))
    bodies = snapshots.filter((F.col("status") == 200) & F.col("content").isNotNull())
    latest = latest_by(bodies, ["url"], ["fetched_at"], among=refs)
    return latest.select(
        "url", "snap_id", "content", im.header_udf("content").alias("h")
    ).select("url", "snap_id", "content", "h.format", "h.width", "h.height")


def image_dataset_df(snapshots: DataFrame, lo=(100, 100), hi=(4000, 4000), p: float = 0.8,
                     seed: str = "0", with_content: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(dataset, dropped)``: kept images with name and split, dropped ones with a reason."""
    cands = image_candidates(snapshots)
    reason = (
        F.when(F.col("format").isNull(), F.lit("unreadable"))
        .when(~im.in_bounds(lo, hi), F.lit("out_of_bounds"))
    )
    flagged = cands.withColumn("reason", reason)
    kept = flagged.filter(F.col("reason").isNull()).withColumn(
        "name", im.asset_name(F.col("url"), F.col("format"))
    )
    cols = ["url", "name", "format", "width", "height", "split"] + (["content"] if with_content else [])
    dataset = im.exact_split(kept, "url", p, seed).select(*cols)
    dropped = flagged.filter(F.col("reason").isNotNull()).select("url", "format", "width", "height", "reason")
    return dataset, dropped


def image_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Filtered, named image table split exactly into train and validation."""
    return image_dataset_df(_snapshots(spark, root))[0]


def write_split_images_df(dataset_with_content: DataFrame) -> DataFrame:
    return dataset_with_content.select(
        "url", "split", F.concat("split", F.lit("/"), "name").alias("path"), "content"
    )


def write_split_images(spark: SparkSession, root: str) -> DataFrame:
    """Image files keyed by split folder, bytes unchanged."""
    ds, _ = image_dataset_df(_snapshots(spark, root), with_content=True)
    return write_split_images_df(ds)


def write_image_files(files: DataFrame, path: str) -> None:
    """Write image files, bytes included, as Parquet partitioned by split."""
    files.write.mode("error").partitionBy("split").parquet(path)


def image_fetch_status(spark: SparkSession, root: str, lo=(100, 100), hi=(4000, 4000)) -> DataFrame:
    """Per referenced image URL: referencing pages, stored copy and its header."""
    snaps = _snapshots(spark, root)
    refs = materialize(image_urls_df(snaps), "image-references")
    counts = refs.groupBy("image_url").agg(F.countDistinct("url").alias("pages"))
    cands = image_candidates(snaps, refs).select(
        F.col("url").alias("image_url"), F.lit(True).alias("stored"), "format", "width", "height"
    )
    return counts.join(cands, "image_url", "left").select(
        "image_url", "pages", F.coalesce("stored", F.lit(False)).alias("fetched"),
        "format", "width", "height",
        F.coalesce(im.in_bounds(lo, hi), F.lit(False)).alias("in_bounds"),
    )


# --- listings and search results ----------------------------------------------------------

def follow_pagination_df(snapshots: DataFrame, starts: DataFrame | None = None,
                         item_class: str = "item") -> DataFrame:
    """Items of every listing chain, following next-page links until none is left.

    A chain ends where a page is missing, has no next page or leads back to a
    page of the chain.  Each job doubles the stretch that is known of every
    chain: a link table that leaps as far as the stretch is long takes its pages
    to the next ones.  A page met twice keeps its first place.
    """
    pages = latest_pages(snapshots)
    parsed = parse(pages.select("snap_id", "url", "html"))
    listing = ex.listing_pages(parsed, item_class)
    listing = materialize(ex.with_targets(listing, href="next_href", out="next_url").select(
        "url", "items", "next_url", "is_listing"
    ), "listing-pages")
    urls = listing.select(F.col("url").alias("page_url"))
    if starts is None:
        starts = listing.filter("is_listing").select(F.col("url").alias("start_url"))
    known = starts.select("start_url", F.lit(1).alias("page_no"), F.col("start_url").alias("page_url"))
    known = materialize(known.distinct().join(urls, "page_url", "left_semi"), "chain-pages")
    leaps = listing.select("url", F.col("next_url").alias("page_url")).join(urls, "page_url", "left_semi")
    length, count = 1, known.count()
    while True:
        leaps = materialize(leaps, "page-leaps")
        further = known.withColumnRenamed("page_url", "url").join(leaps, "url").select(
            "start_url", (F.col("page_no") + length).alias("page_no"), "page_url"
        )
        known = known.unionByName(further).groupBy("start_url", "page_url").agg(F.min("page_no").alias("page_no"))
        known = materialize(known, "chain-pages")
        before, count = count, known.count()
        if count == before:
            break
        leaps = leaps.withColumnRenamed("page_url", "middle").join(
            leaps.withColumnRenamed("url", "middle"), "middle"
        ).select("url", "page_url")
        length *= 2
    return known.join(listing.select(F.col("url").alias("page_url"), "items"), "page_url").select(
        "start_url", F.col("page_no").cast("int"), "page_url", F.posexplode("items").alias("pos", "item")
    ).select("start_url", "page_no", F.col("pos").cast("int"), "page_url", "item")


def follow_pagination(spark: SparkSession, root: str) -> DataFrame:
    """Items of every listing in order across its next-page chain."""
    return follow_pagination_df(_snapshots(spark, root))


def keyword_hits_df(snapshots: DataFrame, keywords) -> DataFrame:
    pages = latest_pages(snapshots)
    texts = parse(pages.select("snap_id", "url", "html"), elements=False)
    found = texts.select("snap_id", "url", F.explode(keywords_within(F.col("text"), list(keywords))).alias("keyword"))
    return found.select("url", "keyword", "snap_id")


def keyword_hits(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Pages whose case-folded text contains each keyword."""
    return keyword_hits_df(_snapshots(spark, root), keywords)


PAGE_LANGS = ("ru", "en", "de")


def page_text_corpus_df(snapshots: DataFrame) -> DataFrame:
    pages = latest_pages(snapshots)
    texts = parse(pages.select("snap_id", "url", "fetched_at", "html"), elements=False)
    seg = first_segment("url")
    return texts.select(
        "url", "snap_id", "fetched_at", host("url").alias("host"),
        F.when(seg.isin(*PAGE_LANGS), seg).alias("lang"),
        "text", F.length("text").alias("n_chars"),
    )


def page_text_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Text of the latest successful capture of every stored URL."""
    return page_text_corpus_df(_snapshots(spark, root))


def write_page_text_corpus(corpus: DataFrame, path: str) -> None:
    """Write the corpus as Parquet partitioned by host."""
    corpus.write.mode("overwrite").partitionBy("host").parquet(path)


def page_versions_df(snapshots: DataFrame) -> DataFrame:
    """Runs of successive captures of a URL with equal text, numbered from 1.

    Pages are parsed once and their texts written.  Only ids, times and digests
    are sorted by URL, so a URL with very many captures stays cheap; the texts of
    the versions' first captures are joined back at the end.
    """
    captures = snapshots.filter(usable_page()).select("snap_id", "url", "fetched_at", "html")
    texts = materialize(parse(captures, elements=False), "page-texts")
    in_time = Window.partitionBy("url").orderBy("fetched_at", "snap_id")
    seen = texts.select("snap_id", "url", "fetched_at", F.sha2("text", 256).alias("digest"))
    changed = ~F.col("digest").eqNullSafe(F.lag("digest").over(in_time))
    runs = seen.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_time).cast("int"))
    first = F.min(F.struct("fetched_at", "snap_id")).alias("first")
    versions = runs.groupBy("url", "version").agg(first, F.count(F.lit(1)).alias("n_captures"))
    valid_to = F.lead("first.fetched_at").over(Window.partitionBy("url").orderBy("version"))
    return (
        versions.select("url", "version", "first.snap_id", F.col("first.fetched_at").alias("valid_from"), valid_to.alias("valid_to"), "n_captures")
        .join(texts.select("snap_id", "text"), "snap_id")
        .select("url", "version", "snap_id", "valid_from", "valid_to", "n_captures", "text")
    )


def page_versions(spark: SparkSession, root: str) -> DataFrame:
    """History of every page: each version of its text and when it was seen."""
    return page_versions_df(_snapshots(spark, root))


def ranked_page_search_df(snapshots: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """``(term, rank, url, score)``: the k pages that fit each dictionary term best."""
    pages = latest_pages(snapshots)
    texts = parse_pages(pages.select("url", "html"), key="url", elements=False)
    return ranked_search(texts, "url", clean_terms(terms), "term", k)


def ranked_page_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten stored pages that fit each dictionary term best, by BM25 relevance."""
    return ranked_page_search_df(_snapshots(spark, root), read_table(spark, root, "terms"), k)


def snapshot_lookup_df(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each request row with the body of its URL's latest successful fetch, or nulls."""
    best = latest_successful(snapshots, among=requests).select(
        "url", "snap_id", "fetched_at", "status", "html", "content"
    )
    return requests.select("query_id", "rank", "url").join(best, "url", "left").select(
        "query_id", "rank", "url", "snap_id", "fetched_at", "status", "html", "content"
    )


def snapshot_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every search result with its stored body, or null when never fetched successfully."""
    return snapshot_lookup_df(read_table(spark, root, "search_results"), _snapshots(spark, root))


def search_result_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per city group: listed, distinct and fetched search results."""
    results = read_table(spark, root, "search_results")
    usable = (
        _snapshots(spark, root).filter((F.col("status") == 200) & has_html())
        .select("url").distinct().withColumn("ok", F.lit(1))
    )
    return (
        results.join(usable, "url", "left")
        .groupBy("grp")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.countDistinct("query_id").alias("queries"),
            F.countDistinct("url").alias("distinct_urls"),
            F.count("ok").alias("fetched"),
        )
        .select("grp", "listed", "queries", "distinct_urls", "fetched",
                (F.col("listed") - F.col("fetched")).alias("failed"))
    )


def first_n_per_group(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n search results of each query by rank."""
    results = read_table(spark, root, "search_results").select("query_id", "grp", "rank", "url")
    order = Window.partitionBy("query_id").orderBy("rank")
    return results.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= n).drop("_r")


# The first n results per query, in SQL (n = 10).
FIRST_N_PER_GROUP_SQL = """
SELECT query_id, grp, rank, url FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rank) AS r FROM search_results
) WHERE r <= 10
"""

# Coverage of search results by usable stored pages, in SQL.
SEARCH_RESULT_COVERAGE_SQL = """
WITH ok AS (SELECT DISTINCT url, 1 AS ok FROM snapshots WHERE status = 200 AND length(html) > 0)
SELECT grp, CAST(count(*) AS BIGINT) AS listed, CAST(count(DISTINCT query_id) AS BIGINT) AS queries,
       CAST(count(DISTINCT r.url) AS BIGINT) AS distinct_urls, CAST(count(ok) AS BIGINT) AS fetched,
       CAST(count(*) - count(ok) AS BIGINT) AS failed
FROM search_results r LEFT JOIN ok USING (url) GROUP BY grp
"""

# Each search result with its latest successful fetch, in SQL (bodies left out).
SNAPSHOT_LOOKUP_SQL = """
WITH ok AS (
  SELECT * FROM snapshots WHERE status = 200 AND (length(html) > 0 OR content IS NOT NULL)
), best AS (
  SELECT url, arg_max(snap_id, (fetched_at, snap_id)) AS snap_id FROM ok GROUP BY url
)
SELECT r.query_id, r.rank, r.url, s.snap_id, s.fetched_at, s.status
FROM search_results r LEFT JOIN best b USING (url) LEFT JOIN snapshots s ON s.snap_id = b.snap_id
"""
