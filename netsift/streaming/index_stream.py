"""The latest usable capture per crawl and URL, maintained from the index as a stream.

The index arrives as Parquet files.  A streaming aggregation keeps, per
``(crawl, url)``, the usable line of greatest ``seq`` and the running count
of usable lines in Spark's state store; its update-mode output (the full new
state of every touched key) is upserted into a keyed table by
``foreachBatch``.  The state and the source offsets live in the query's
checkpoint folder, so a stopped query resumes where it left off without
losing or double-counting lines, and a late line (smaller ``seq``) can never
replace a greater one because the state is a maximum, not the last arrival.

There is no watermark: the table keeps every key for good, as the batch job
does.  At scale the state store should be RocksDB-backed
(``spark.sql.streaming.stateStore.providerClass``), which keeps the per-key
state on local disk instead of the executor heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.sinks.keyed import KeyedUpdateLog
from netsift.sources import crawl_index as ci
from netsift.sources.tables import SCHEMAS

KEYS = ["crawl", "url"]
RESULT_SCHEMA = T.StructType([
    T.StructField("crawl", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("n_lines", T.LongType()),
])


def read_index_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The crawl index under ``path`` (a folder or glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(SCHEMAS["crawl_index"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def run_latest_capture_stream(
    index_stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start the query that upserts the latest usable line per key into ``table_dir``.

    With ``available_now`` the query processes what the source holds (in as
    many micro-batches as the source limits allow) and stops; otherwise it
    runs until stopped.  Returns the ``StreamingQuery``.
    """
    table = KeyedUpdateLog(table_dir, KEYS)
    state = ci.latest_capture(index_stream)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest_capture_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table written by ``run_latest_capture_stream``."""
    return KeyedUpdateLog(table_dir, KEYS).read(spark, RESULT_SCHEMA)


def latest_capture_from_stream(
    spark: SparkSession, index_path: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the stream over everything under ``index_path`` and return the resulting table.

    ``work_dir`` holds the keyed table and the query checkpoint; running
    again with the same ``work_dir`` resumes from the checkpoint and only
    reads files that arrived since.
    """
    query = run_latest_capture_stream(
        read_index_stream(spark, index_path, files_per_batch),
        os.path.join(work_dir, "table"),
        os.path.join(work_dir, "checkpoint"),
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_latest_capture_table(spark, os.path.join(work_dir, "table"))
