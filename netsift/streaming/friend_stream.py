"""Friend-list responses validated as a stream, with failures routed to a quarantine.

Each micro-batch is classified by the same column expressions as the batch
job (``sources.friends.classify``); usable rows are appended to one table
and failed rows, with their reason, to a quarantine table.  Both writes of
a batch go to folders named by the batch id, so a batch that Spark re-runs
after a failure replaces its own output instead of repeating it, and the
checkpointed source offsets make a restarted query pick up exactly the
rows not yet written.  Classification is per row, so late rows need no
special handling.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.sinks.keyed import BatchAppendTable
from netsift.sources import friends as fr
from netsift.sources.tables import SCHEMAS

RESULT_SCHEMA = T.StructType([
    T.StructField("user_ref", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("api_code", T.IntegerType()),
    T.StructField("n_items", T.IntegerType()),
])


def read_friend_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["friend_lists"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def run_friend_validation_stream(
    friend_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start the query appending usable rows to ``out_dir/usable`` and failures to ``out_dir/quarantine``."""
    usable = BatchAppendTable(os.path.join(out_dir, "usable"))
    quarantine = BatchAppendTable(os.path.join(out_dir, "quarantine"))
    rows = fr.classify(friend_stream).select(*RESULT_SCHEMA.fieldNames())

    def route(batch: DataFrame, batch_id: int) -> None:
        # the batch is read twice (two filters), so keep it for the second pass
        batch.persist()
        try:
            usable.write(batch.filter(F.col("error").isNull()), batch_id)
            quarantine.write(batch.filter(F.col("error").isNotNull()), batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(route)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_validated(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(usable, quarantine)`` tables written by the stream."""
    return (
        BatchAppendTable(os.path.join(out_dir, "usable")).read(spark, RESULT_SCHEMA),
        BatchAppendTable(os.path.join(out_dir, "quarantine")).read(spark, RESULT_SCHEMA),
    )


def validate_friend_stream(
    spark: SparkSession, friend_path: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the stream over everything under ``friend_path``; return all classified rows."""
    query = run_friend_validation_stream(
        read_friend_stream(spark, friend_path, files_per_batch),
        os.path.join(work_dir, "out"),
        os.path.join(work_dir, "checkpoint"),
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    usable, failed = read_validated(spark, os.path.join(work_dir, "out"))
    return usable.unionByName(failed)
