"""Stored wiki API responses: typed pages, article links, lookups, daily pictures.

Each API's JSON is parsed once with a declared schema.  ``get_json_object``
tells unparseable text apart (it gives null), so bad rows can be set aside
instead of silently turning into empty records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.functions.text import ustrip

_TITLED = T.ArrayType(T.StructType([
    T.StructField("ns", T.LongType()), T.StructField("title", T.StringType()),
]))

QUERY_SCHEMA = T.StructType([
    T.StructField("query", T.StructType([
        T.StructField("pages", T.MapType(T.StringType(), T.StructType([
            T.StructField("pageid", T.LongType()),
            T.StructField("ns", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("missing", T.StringType()),
            T.StructField("extract", T.StringType()),
            T.StructField("images", _TITLED),
            T.StructField("links", _TITLED),
            T.StructField("imageinfo", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
        ]))),
    ])),
])

PARSE_SCHEMA = T.StructType([
    T.StructField("parse", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("pageid", T.LongType()),
        T.StructField("links", T.ArrayType(T.StructType([
            T.StructField("ns", T.LongType()),
            T.StructField("exists", T.StringType()),
            T.StructField("*", T.StringType()),
        ]))),
    ])),
    T.StructField("error", T.StructType([
        T.StructField("code", T.StringType()), T.StructField("info", T.StringType()),
    ])),
])

SEARCH_SCHEMA = T.StructType([
    T.StructField("search", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("pageid", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("description", T.StringType()),
    ]))),
])


def parses(c: Column | str = "response") -> Column:
    """True when the text is well-formed JSON."""
    return F.get_json_object(c, "$").isNotNull()


def article_key(c: Column | str) -> Column:
    """An article name as compared: trimmed, with '_' read as a space."""
    return F.translate(ustrip(c), "_", " ")


def _titles(arr: Column) -> Column:
    return F.coalesce(F.transform(arr, lambda x: x["title"]), F.array().cast("array<string>"))


def query_pages(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pages, quarantine)`` of query responses: one row per page entry.

    Of missing pages all other fields are null; absent lists are empty arrays.
    """
    rows = responses.filter(F.col("api") == "query")
    bad = rows.filter(~parses()).withColumn("reason", F.lit("bad_json"))
    good = rows.filter(parses()).select(
        "resp_id", "name", "lang", "fetched_at",
        F.explode_outer(F.from_json("response", QUERY_SCHEMA)["query"]["pages"]).alias("page_key", "p"),
    ).filter(F.col("page_key").isNotNull())
    missing = F.col("p.missing").isNotNull()
    pages = good.select(
        "resp_id", "name", "lang", "fetched_at", "page_key",
        F.when(~missing, F.col("p.pageid")).alias("pageid"),
        F.when(~missing, F.col("p.title")).alias("title"),
        missing.alias("missing"),
        F.when(~missing, F.col("p.extract")).alias("extract"),
        F.when(~missing, _titles(F.col("p.images"))).alias("images"),
        F.when(~missing, _titles(F.col("p.links"))).alias("links"),
        F.when(~missing, F.coalesce(F.transform("p.imageinfo", lambda x: x["url"]), F.array().cast("array<string>"))).alias("image_urls"),
    )
    return pages, bad


SCAN_COLUMNS = ["resp_id", "name", "page_key", "pageid", "title", "missing", "extract",
                "images", "links", "image_urls"]


def article_parses(responses: DataFrame) -> DataFrame:
    """Parseable parse responses: ``(resp_id, name, lang, fetched_at, title, links, is_error)``.

    ``links`` are the targets of namespace-0 links in order.
    """
    rows = responses.filter((F.col("api") == "parse") & parses())
    p = F.from_json("response", PARSE_SCHEMA)
    return rows.select(
        "resp_id", "name", "lang", "fetched_at",
        p["parse"]["title"].alias("title"),
        F.transform(F.filter(p["parse"]["links"], lambda l: l["ns"] == 0), lambda l: l["*"]).alias("links"),
        p["parse"].isNull().alias("is_error"),
    )


def wiki_links(responses: DataFrame) -> DataFrame:
    """Resolved title and ordered namespace-0 links of every article parse."""
    arts = article_parses(responses).filter(~F.col("is_error"))
    return arts.select(
        "resp_id", ustrip("name").alias("name"), "lang", "title",
        F.posexplode("links").alias("pos", "target"),
    ).select("resp_id", "name", "lang", "title", F.col("pos").cast("int"), "target")


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row with the greatest ``(fetched_at, resp_id)`` per key."""
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("resp_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def first_present_page(pages: DataFrame) -> DataFrame:
    """Per response, the first non-missing page by numeric page id."""
    present = pages.filter(~F.col("missing"))
    w = Window.partitionBy("resp_id").orderBy(F.col("page_key").try_cast("bigint"), "page_key")
    return present.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def media_file(first_image_title: Column) -> Column:
    """File name of an image title: spaces to '_' and the namespace prefix (5 characters) dropped."""
    return F.substring(F.regexp_replace(first_image_title, " ", "_"), 6, 1 << 30)


def media_path(file: Column) -> Column:
    """Hashed two-level storage path ``h[0]/h[0:2]/file`` with ``h`` the MD5 of the name."""
    h = F.md5(F.encode(file, "UTF-8"))
    return F.concat_ws("/", F.substring(h, 1, 1), F.substring(h, 1, 2), file)


def hashed_media_urls(pages: DataFrame) -> DataFrame:
    """``(resp_id, page_key, file, path)`` for pages with at least one image."""
    with_img = pages.filter(F.size("images") > 0)
    file = media_file(F.get("images", 0))
    return with_img.select("resp_id", "page_key", file.alias("file")).select(
        "resp_id", "page_key", "file", media_path(F.col("file")).alias("path")
    )


def daily_media(responses: DataFrame) -> DataFrame:
    """Per day with a picture-of-the-day response: file, media path and caption."""
    pages, _bad = query_pages(responses.filter(F.col("api") == "query"))
    potd = responses.filter((F.col("api") == "query") & parses()).select(
        "resp_id", "fetched_at",
        F.regexp_extract(ustrip("name"), r"^POTD/(\d{4}-\d{2}-\d{2})$", 1).alias("d"),
    ).filter(F.length("d") > 0).select("resp_id", "fetched_at", F.try_to_timestamp("d", F.lit("yyyy-MM-dd")).cast("date").alias("day"))
    potd = _latest(potd.filter(F.col("day").isNotNull()).withColumnRenamed("day", "k"), ["k"]).withColumnRenamed("k", "day")
    first = first_present_page(pages).select("resp_id", "images", "extract")
    joined = potd.join(first, "resp_id", "left")
    file = F.when(F.size("images") > 0, media_file(F.get("images", 0)))
    return joined.select("day", file.alias("file"), F.col("extract").alias("caption")).select(
        "day", "file", F.when(F.col("file").isNotNull(), media_path(F.col("file"))).alias("media_path"), "caption"
    )


def dated_assets(media: DataFrame) -> DataFrame:
    """Two rows per day with a picture: the asset (no stored bytes) and its caption text."""
    rows = media.filter(F.col("file").isNotNull())
    stem = F.regexp_replace("file", r"\.[^.]*$", "")
    asset = rows.select("day", F.lit("asset").alias("kind"), F.col("file").alias("path"),
                        F.lit(None).cast("binary").alias("content"))
    caption = rows.select("day", F.lit("caption").alias("kind"), F.concat(stem, F.lit(".txt")).alias("path"),
                          F.encode(F.coalesce("caption", F.lit("")), "UTF-8").alias("content"))
    return asset.unionByName(caption)


def federated_lookup(responses: DataFrame) -> DataFrame:
    """One record per trimmed (name, lang) from its latest parse, query and search responses."""
    keyed = responses.withColumn("key", ustrip("name"))
    names = keyed.select(F.col("key").alias("name"), "lang").distinct()
    arts = _latest(article_parses(keyed.drop("name").withColumnRenamed("key", "name")), ["name", "lang"]).select(
        "name", "lang", F.when(~F.col("is_error"), F.col("title")).alias("parse_title"),
        F.when(~F.col("is_error"), F.size("links")).cast("int").alias("n_links"),
    )
    q_latest = _latest(
        keyed.filter((F.col("api") == "query") & parses()).select("resp_id", F.col("key").alias("name"), "lang", "fetched_at"),
        ["name", "lang"],
    )
    pages, _ = query_pages(responses.filter(F.col("api") == "query"))
    first = first_present_page(pages).select("resp_id", "extract", F.get("images", 0).alias("first_image"))
    query = q_latest.join(first, "resp_id", "left").select("name", "lang", "extract", "first_image")
    s_latest = _latest(
        keyed.filter((F.col("api") == "entity_search") & parses()).select(
            "resp_id", F.col("key").alias("name"), "lang", "fetched_at", "response"
        ),
        ["name", "lang"],
    )
    hits = F.from_json("response", SEARCH_SCHEMA)["search"]
    search = s_latest.select(
        "name", "lang",
        F.transform(hits, lambda h: h["id"]).alias("entity_ids"),
        F.get(hits, 0)["label"].alias("first_label"),
    )
    return (
        names.join(arts, ["name", "lang"], "left")
        .join(query, ["name", "lang"], "left")
        .join(search, ["name", "lang"], "left")
        .select("name", "lang", "parse_title", "n_links", "extract", "first_image", "entity_ids", "first_label")
    )
