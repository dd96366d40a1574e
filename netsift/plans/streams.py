"""Incremental jobs: the index and friend lists read as streams, snapshots merged by URL.

Each job runs over the whole stored table and returns the table it
maintains.  Working folders (keyed tables, quarantine, stream checkpoints)
are new folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsift.session import scratch_path
from netsift.sinks.current_pages import CurrentPagesTable
from netsift.sources.tables import read_table, stream_path
from netsift.streaming.friend_stream import validate_friend_stream
from netsift.streaming.index_stream import latest_capture_from_stream


def index_stream_latest_capture(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable line per crawl and URL, kept by a streaming upsert over the index."""
    return latest_capture_from_stream(
        spark, stream_path(root, "crawl_index"), scratch_path(spark, "index-stream")
    )


def friend_stream_failures(spark: SparkSession, root: str) -> DataFrame:
    """Friend-list responses validated as a stream: usable rows and quarantined failures."""
    return validate_friend_stream(
        spark, stream_path(root, "friend_lists"), scratch_path(spark, "friend-stream")
    )


def snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current-page table after merging the stored snapshots by URL."""
    table = CurrentPagesTable(scratch_path(spark, "current-pages"))
    table.merge(read_table(spark, root, "snapshots"), "snapshots")
    return table.read(spark)
