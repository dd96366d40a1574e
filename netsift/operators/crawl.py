"""Site crawls over stored pages: least-hop reachability, PDF quotas, archive paths.

The crawl advances all seeds together, one hop per round: the frontier is
joined to the link table, visited URLs are removed with an anti join, and
each newly reached URL keeps the least sequence of link positions (``min``
over arrays compares element by element).  The link table is computed once
and checkpointed; each round is checkpointed too.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.functions.urls import url_path
from netsift.session import ensure_checkpoint_dir, materialize
from netsift.sources.zip_archives import bytes_members


def reach(seeds: DataFrame, links: DataFrame, fetched: DataFrame, depth: int) -> DataFrame:
    """``(seed, url, hops, path, positions, fetched)`` for URLs within ``depth - 1`` hops.

    ``links(url, pos, target)`` are the crawlable links of fetched pages;
    ``fetched(url)`` lists URLs that have a usable capture.  Pages without a
    capture are reached but not expanded.
    """
    spark = seeds.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.select("url", "pos", "target").checkpoint()
    frontier = seeds.select(
        F.col("seed"), F.col("seed").alias("url"), F.lit(0).alias("hops"),
        F.array("seed").alias("path"), F.array().cast("array<int>").alias("positions"),
    ).distinct().checkpoint()
    reached = frontier
    for hop in range(1, max(depth, 1)):
        cand = (
            frontier.join(links, "url")
            .select("seed", F.col("target").alias("url"),
                    F.concat("path", F.array("target")).alias("path"),
                    F.concat("positions", F.array("pos")).alias("positions"))
            .join(reached.select("seed", "url"), ["seed", "url"], "left_anti")
        )
        best = cand.groupBy("seed", "url").agg(F.min(F.struct("positions", "path")).alias("b"))
        frontier = best.select(
            "seed", "url", F.lit(hop).alias("hops"), F.col("b.path").alias("path"),
            F.col("b.positions").alias("positions"),
        )
        frontier = materialize(frontier, "crawl-frontier")
        if frontier.isEmpty():
            break
        reached = materialize(reached.unionByName(frontier), "crawl-reached")
    return reached.join(fetched.select("url").distinct().withColumn("fetched", F.lit(True)), "url", "left").select(
        "seed", "url", F.col("hops").cast("int"), "path", "positions",
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
    )


def quota_links(reached: DataFrame, pdfs: DataFrame, per_page: int, global_cap: int) -> DataFrame:
    """PDF links under a per-page cap, then a global cap per seed, in crawl order.

    Pages are ordered by their link-position path (shorter first on a tie),
    links by position.  Repeated targets still use quota.
    """
    page_rank = Window.partitionBy("seed", "url").orderBy("pos")
    capped = (
        reached.select("seed", "url", "positions")
        .join(pdfs.select("url", "pos", "target"), "url")
        .withColumn("_r", F.row_number().over(page_rank))
        .filter(F.col("_r") <= per_page)
    )
    crawl_order = Window.partitionBy("seed").orderBy("positions", "url", "pos")
    return (
        capped.withColumn("order_no", F.row_number().over(crawl_order).cast("int"))
        .filter(F.col("order_no") <= global_cap)
        .select("seed", F.col("url").alias("page_url"), F.col("pos").cast("int"),
                F.col("target").alias("pdf_url"), "order_no")
    )


def archive_folder(path: Column) -> Column:
    """Each hop's URL path, stripped of '/' at both ends, joined by '/'."""
    return F.array_join(F.transform(path, lambda u: F.btrim(url_path(u), F.lit("/"))), "/")


def archive_paths(reached: DataFrame, pdfs: DataFrame) -> DataFrame:
    """``(seed, pdf_url, pdf_path, txt_path)`` for every PDF linked from a reached page.

    When several reached pages link the same PDF, the first in crawl order
    (path, then link position) names it.
    """
    rows = reached.select("seed", "url", "path", "positions").join(
        pdfs.select("url", "pos", F.col("target").alias("pdf_url")), "url"
    )
    first = Window.partitionBy("seed", "pdf_url").orderBy("positions", "url", "pos")
    chosen = rows.withColumn("_r", F.row_number().over(first)).filter("_r = 1")
    pdf_name = F.substring_index(url_path(F.col("pdf_url")), "/", -1)
    pdf_path = F.concat(archive_folder(F.col("path")), F.lit("/"), pdf_name)
    return chosen.select(
        "seed", "pdf_url", pdf_path.alias("pdf_path"),
        F.replace(pdf_path, F.lit(".pdf"), F.lit(".txt")).alias("txt_path"),
    )


# --- zip archives ---------------------------------------------------------------------------

ENTRY_TYPE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def zip_entries(archives: DataFrame, key: str, content: str = "content") -> DataFrame:
    """``(source, path, content)`` for every member of every zip body in ``archives``.

    A member that cannot be read has null content; a body that is no archive has no members.
    """
    def unpack(batches):
        for batch in batches:
            src, paths, bodies = [], [], []
            for k, body in zip(batch.column(key).to_pylist(), batch.column(content).to_pylist()):
                for path, member in bytes_members(body):
                    src.append(str(k))
                    paths.append(path)
                    bodies.append(member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(src, pa.string()), pa.array(paths, pa.string()), pa.array(bodies, pa.binary())],
                ["source", "path", "content"],
            )

    zips = archives.filter(F.substring(F.col(content), 1, 4) == F.lit(b"PK\x03\x04")).select(key, content)
    return zips.mapInArrow(unpack, ENTRY_TYPE)
