"""The current-page table: snapshots merged by URL into the latest successful fetch.

The table keeps one row per URL that has been fetched at all: the winning
successful fetch (latest ``fetched_at``, ties by greatest ``snap_id``; null
fields while none succeeded), the number of fetches and the first time the
URL was seen.  Winners, counts and minima combine associatively, so merging
batches in any order or grouping gives the same table.

Storage is a series of complete Parquet versions ``v=N`` plus a ledger of
merged batch ids.  A merge writes version N+1 and then records the batch in
the ledger; a batch already in the ledger is skipped, so rerunning it
changes nothing, and a merge that dies before the ledger row leaves only an
unreferenced folder that the retry overwrites.  Each merge reads the current
version once and writes the next; where a table format with ``MERGE`` is
available, this class is the piece to swap for it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.sinks.keyed import read_if_written
from netsift.sources.snapshots import successful_fetch

STORED_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("best", T.StructType([
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("snap_id", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ])),
    T.StructField("n_fetches", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
])


def _best_struct() -> Column:
    # field order makes struct comparison rank by fetched_at, then snap_id
    return F.struct("fetched_at", "snap_id", "content_type", "html", "content")


def summarize(batch: DataFrame) -> DataFrame:
    """Per URL of a batch of snapshots: best successful fetch, fetch count, first time seen.

    Every row counts as a fetch.  The winner is the greatest
    ``(fetched_at, snap_id)`` struct among successful rows; ``max`` is a
    partial aggregate, so a URL with many fetches is reduced per task.
    """
    return batch.groupBy("url").agg(
        F.max(F.when(successful_fetch(), _best_struct())).alias("best"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.min("fetched_at").alias("first_seen"),
    )


def combine(current: DataFrame, update: DataFrame) -> DataFrame:
    """Merge two stored-shape tables by URL."""
    a, b = current.alias("a"), update.alias("b")
    joined = a.join(b, F.col("a.url") == F.col("b.url"), "full_outer")
    return joined.select(
        F.coalesce("a.url", "b.url").alias("url"),
        # greatest() skips nulls, so a side without a success never wins
        F.greatest("a.best", "b.best").alias("best"),
        (F.coalesce("a.n_fetches", F.lit(0)) + F.coalesce("b.n_fetches", F.lit(0))).alias("n_fetches"),
        F.least("a.first_seen", "b.first_seen").alias("first_seen"),
    )


def current_view(stored: DataFrame) -> DataFrame:
    """The visible table: URLs with a successful fetch, in the published shape."""
    return stored.filter(F.col("best").isNotNull()).select(
        "url", "best.snap_id", "best.fetched_at", "best.content_type", "best.html",
        "best.content", "n_fetches", "first_seen",
    )


class CurrentPagesTable:
    """Versioned current-page table under ``root`` with a ledger of merged batches."""

    def __init__(self, root: str):
        self.root = root
        self.ledger_dir = os.path.join(root, "ledger")

    def _ledger(self, spark: SparkSession) -> DataFrame | None:
        return read_if_written(spark, self.ledger_dir)

    def _head(self, spark: SparkSession) -> tuple[int, set[str]]:
        ledger = self._ledger(spark)
        if ledger is None:
            return 0, set()
        # the ledger has one small row per merge
        rows = ledger.select("batch", "version").collect()
        return max(r["version"] for r in rows), {r["batch"] for r in rows}

    def _version_path(self, version: int) -> str:
        return os.path.join(self.root, f"v={version:09d}")

    def stored(self, spark: SparkSession) -> DataFrame:
        version, _ = self._head(spark)
        if version == 0:
            return spark.createDataFrame([], STORED_SCHEMA)
        return spark.read.schema(STORED_SCHEMA).parquet(self._version_path(version))

    def read(self, spark: SparkSession) -> DataFrame:
        return current_view(self.stored(spark))

    def merge(self, batch: DataFrame, batch_name: str) -> bool:
        """Merge a batch of snapshots; returns False when the batch was merged before."""
        spark = batch.sparkSession
        version, merged = self._head(spark)
        if batch_name in merged:
            return False
        nxt = version + 1
        combine(self.stored(spark), summarize(batch)).write.mode("overwrite").parquet(
            self._version_path(nxt)
        )
        spark.createDataFrame([(batch_name, nxt)], "batch string, version int").write.mode(
            "append"
        ).parquet(self.ledger_dir)
        return True


# The current-page table of a whole snapshots table, stated in SQL.
CURRENT_PAGES_SQL = """
WITH ok AS (
  SELECT * FROM snapshots
  WHERE status = 200 AND ((html IS NOT NULL AND length(html) > 0) OR content IS NOT NULL)
), best AS (
  SELECT url, arg_max(snap_id, (fetched_at, snap_id)) AS snap_id FROM ok GROUP BY url
), seen AS (
  SELECT url, CAST(count(*) AS BIGINT) AS n_fetches, min(fetched_at) AS first_seen
  FROM snapshots GROUP BY url
)
SELECT b.url, s.snap_id, s.fetched_at, s.content_type, s.html, s.content, n.n_fetches, n.first_seen
FROM best b JOIN snapshots s ON s.snap_id = b.snap_id JOIN seen n ON n.url = b.url
"""
