"""Keyed tables and append tables written by streaming micro-batches.

A streaming aggregation in update mode emits, for every key touched by a
micro-batch, the key's complete new state.  ``KeyedUpdateLog`` stores those
rows as one Parquet folder per batch (``batch_id=N``) and resolves the
current table as the row of the greatest batch per key.  Writing a batch is
proportional to the batch, not the table, and a batch that Spark re-runs
after a failure overwrites its own folder, so the table is exactly-once.
``compact`` folds the log into one base folder when reads grow slow.

``BatchAppendTable`` is the same idea for plain appends (one folder per
batch, overwritten on a re-run), used for usable rows and their quarantine.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; a damaged one is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COL}={batch_id}")


def _read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All batch folders under ``root``, or None before the first batch is written."""
    return read_if_written(spark, root)


class BatchAppendTable:
    """Rows appended one micro-batch at a time, idempotent per batch id."""

    def __init__(self, root: str):
        self.root = root

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(_batch_folder(self.root, batch_id))

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """All rows written so far (the ``batch_id`` column is dropped)."""
        df = _read_batches(spark, self.root)
        if df is None:
            return spark.createDataFrame([], schema)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


class KeyedUpdateLog:
    """A table keyed by ``keys`` whose rows are replaced by later batches."""

    def __init__(self, root: str, keys: list[str]):
        self.root = root
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Store the new state of the keys in ``rows`` as batch ``batch_id``."""
        rows.write.mode("overwrite").parquet(_batch_folder(self.root, batch_id))

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """The current table: per key, the row of the greatest batch."""
        log = _read_batches(spark, self.root)
        if log is None:
            return spark.createDataFrame([], schema)
        values = [f.name for f in schema.fields if f.name not in self.keys]
        # max_by is a partial aggregate: a key updated by many batches is
        # reduced per task before the shuffle.
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
        )
        return latest.select(
            *[F.col(k).cast(schema[k].dataType) for k in self.keys],
            *[F.col(f"_v.{v}").cast(schema[v].dataType).alias(v) for v in values],
        )

    def compact(self, spark: SparkSession, schema, base_batch_id: int) -> None:
        """Write the resolved table as one batch folder (``base_batch_id``).

        ``base_batch_id`` must be at least the greatest batch already
        written, so later batches still win; folders of older batches become
        redundant and may be removed by whoever owns the storage.
        """
        current = self.read(spark, schema)
        path = _batch_folder(self.root, base_batch_id)
        # Spark skips names that begin with an underscore, so readers never see the copy.
        tmp = os.path.join(self.root, f"_compacted-{base_batch_id}-{uuid.uuid4().hex}")
        current.write.mode("overwrite").parquet(tmp)
        spark.read.parquet(tmp).write.mode("overwrite").parquet(path)
