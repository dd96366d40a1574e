"""Wiki jobs: typed responses, article links, lookups, daily pictures, link walks.

The link walk advances one breadth-first level per Spark job.  The article
table (latest parse per name) is derived from the whole response table once
and checkpointed; each level joins the level's articles to it, drops visited
targets with an anti join and keeps the first targets in (parent visit
order, link position) order up to the remaining budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.operators import graph as gr
from netsift.session import ensure_checkpoint_dir, materialize
from netsift.sources import wiki as wk
from netsift.sources.tables import read_table

DEFAULT_LANG = "ru"
FAN_OUT = 4
BUDGET = 30


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wiki_responses")


def scan_wiki_responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed page records of every parseable query response."""
    pages, _bad = wk.query_pages(_responses(spark, root))
    return pages.select(*wk.SCAN_COLUMNS)


def wiki_response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Query responses that do not parse, with the reason."""
    return wk.query_pages(_responses(spark, root))[1]


def wiki_links(spark: SparkSession, root: str) -> DataFrame:
    """Resolved title and ordered main-namespace links of every article parse."""
    return wk.wiki_links(_responses(spark, root))


def federated_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One record per requested name and language from all three APIs."""
    return wk.federated_lookup(_responses(spark, root))


def write_federated_lookup(records: DataFrame, path: str) -> None:
    """Write records as JSON lines: non-ASCII text unescaped, null fields kept."""
    records.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def hashed_media_url(spark: SparkSession, root: str) -> DataFrame:
    """Hashed media path of the first image of every wiki page that has one."""
    pages, _ = wk.query_pages(_responses(spark, root))
    return wk.hashed_media_urls(pages)


def daily_media(spark: SparkSession, root: str) -> DataFrame:
    """Picture of the day per day: file name, media path and caption."""
    return wk.daily_media(_responses(spark, root))


def write_dated_assets(spark: SparkSession, root: str) -> DataFrame:
    """Asset and caption rows per day, ready to be written partitioned by day."""
    return wk.dated_assets(wk.daily_media(_responses(spark, root)))


def save_dated_assets(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").partitionBy("day").parquet(path)


# --- link walk -------------------------------------------------------------------------

def articles(responses: DataFrame, lang: str, fan_out: int) -> DataFrame:
    """``(key, title, links)``: latest usable parse per article name of one language.

    ``links`` holds the first ``fan_out`` namespace-0 targets; error and
    unparseable latest responses make the article missing (no row).
    """
    parsed = responses.filter((F.col("api") == "parse") & (F.col("lang") == lang)).withColumn(
        "key", wk.article_key("name")
    )
    w = Window.partitionBy("key").orderBy(F.col("fetched_at").desc(), F.col("resp_id").desc())
    latest = parsed.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r").filter(wk.parses())
    arts = wk.article_parses(latest.drop("key")).withColumn("key", wk.article_key("name"))
    return arts.filter(~F.col("is_error")).select(
        "key", "title", F.slice("links", 1, fan_out).alias("links")
    )


def default_seed(arts: DataFrame) -> str | None:
    """The least article name that has links: a data-derived starting point."""
    row = arts.filter(F.size("links") > 0).agg(F.min("key")).first()
    return row[0] if row else None


def link_walk(responses: DataFrame, seed: str, lang: str = DEFAULT_LANG, fan_out: int = FAN_OUT,
              budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of a budgeted breadth-first walk from ``seed``.

    ``nodes(key, visit, level, title, expanded)``; ``edges(src, dst, depth,
    visit)`` with ``visit`` the target's visit order.
    """
    spark = responses.sparkSession
    ensure_checkpoint_dir(spark)
    arts = articles(responses, lang, fan_out).checkpoint()
    seed_key = seed.strip().replace("_", " ")
    visited = spark.createDataFrame([(seed_key, 0, 0)], "key string, visit int, level int")
    edges = spark.createDataFrame([], "src string, dst string, depth int, visit int")
    frontier = visited
    count, level = 1, 0
    last_expanded = -1  # visit number up to which articles were expanded
    while count < budget:
        cand = (
            frontier.join(arts, "key")
            .select(F.col("visit").alias("pv"), F.col("title").alias("src"),
                    F.posexplode("links").alias("pos", "dst"))
            .withColumn("key", wk.article_key("dst"))
            .join(visited.select("key"), "key", "left_anti")
        )
        first = Window.partitionBy("key").orderBy("pv", "pos")
        cand = cand.withColumn("_r", F.row_number().over(first)).filter("_r = 1").drop("_r")
        take = cand.orderBy("pv", "pos").limit(budget - count)
        order = Window.orderBy("pv", "pos")
        new = materialize(take.withColumn("visit", (F.row_number().over(order) + count - 1).cast("int")), "walk-new")
        n_new = new.count()
        if n_new == 0:
            last_expanded = count
            break
        # Once the budget is used up, the parents after the last one served are not expanded.
        last_expanded = count - 1 if count + n_new < budget else new.agg(F.max("pv")).first()[0]
        level += 1
        frontier = new.select("key", "visit", F.lit(level).alias("level"))
        visited = materialize(visited.unionByName(frontier), "walk-visited")
        edges = materialize(
            edges.unionByName(new.select("src", "dst", F.lit(level).alias("depth"), "visit")), "walk-edges"
        )
        count += n_new
    nodes = visited.join(arts, "key", "left").select(
        "key", "visit", "level", "title", ((F.size(F.coalesce("links", F.array())) > 0) & (F.col("visit") <= last_expanded)).alias("expanded")
    )
    return nodes, edges


def wiki_link_walk(spark: SparkSession, root: str, seed: str | None = None, lang: str = DEFAULT_LANG,
                   fan_out: int = FAN_OUT, budget: int = BUDGET) -> DataFrame:
    """Discovery edges and depths of a budgeted walk of wiki links from a seed."""
    responses = _responses(spark, root)
    if seed is None:
        seed = default_seed(articles(responses, lang, fan_out))
    if seed is None:
        return spark.createDataFrame([], "src string, dst string, depth int")
    _nodes, edges = link_walk(responses, seed, lang, fan_out, budget)
    return edges.select("src", "dst", "depth")


def _dot_quote(c):
    return F.concat(F.lit('"'), F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', '\\\\"'), F.lit('"'))


def dot_lines(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(line_no, line)``: node statements of expanded articles, then edge statements."""
    node_lines = nodes.filter("expanded").select(
        F.lit(0).alias("part"), F.col("visit").alias("o"), F.concat(_dot_quote(F.col("title")), F.lit(";")).alias("line")
    )
    edge_lines = edges.select(
        F.lit(1).alias("part"), F.col("visit").alias("o"),
        F.concat(_dot_quote(F.col("src")), F.lit(" -> "), _dot_quote(F.col("dst")), F.lit(";")).alias("line"),
    )
    order = Window.orderBy("part", "o")
    return node_lines.unionByName(edge_lines).select(
        F.row_number().over(order).cast("int").alias("line_no"), "line"
    )


def write_dot_graph(spark: SparkSession, root: str, seed: str | None = None, lang: str = DEFAULT_LANG) -> DataFrame:
    """DOT statements of a walked link graph, one row per line."""
    responses = _responses(spark, root)
    if seed is None:
        seed = default_seed(articles(responses, lang, FAN_OUT))
    if seed is None:
        return spark.createDataFrame([], "line_no int, line string")
    nodes, edges = link_walk(responses, seed, lang)
    return dot_lines(nodes, edges)


def save_dot(lines: DataFrame, path: str) -> None:
    """Write one DOT file: the digraph header, the statements in order, the closing brace."""
    spark = lines.sparkSession
    head = spark.createDataFrame([(0, "digraph G {")], "k int, line string")
    tail = spark.createDataFrame([(2, "}")], "k int, line string")
    mid = lines.select(F.lit(1).alias("k"), "line_no", "line")
    full = head.withColumn("line_no", F.lit(0)).unionByName(mid).unionByName(tail.withColumn("line_no", F.lit(0)))
    full.orderBy("k", "line_no").select("line").coalesce(1).write.mode("overwrite").text(path)


def wiki_link_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the stored article graph of each language."""
    responses = _responses(spark, root)
    parsed = responses.filter((F.col("api") == "parse") & wk.parses()).withColumn("key", wk.article_key("name"))
    arts = wk.article_parses(parsed.drop("name").withColumnRenamed("key", "name")).filter(~F.col("is_error"))
    w = Window.partitionBy("lang", "name").orderBy(F.col("fetched_at").desc(), F.col("resp_id").desc())
    latest = arts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    links = latest.select("lang", "name", F.explode("links").alias("t")).select(
        "lang", "name", wk.article_key("t").alias("target")
    )
    vertices = latest.select("lang", F.col("name").alias("vertex")).unionByName(
        links.select("lang", F.col("target").alias("vertex"))
    ).distinct()
    pairs = gr.undirected(links, src="name", dst="target", group=["lang"])
    comps = gr.components_with_sizes(vertices, pairs, group=["lang"])
    return comps.select("lang", F.col("vertex").alias("name"), "component", "size")
