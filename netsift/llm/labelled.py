"""Pick labelled documents to learn from, and rows held out from learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text falls in the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(text, label)`` of at most ``most`` documents, half of them of each 0/1 label if there are enough.

    Which ones is set by a hash of the id, so the sample is spread over the
    table and stays the same from run to run.  Only ids of this bounded sample
    are broadcast.
    """
    rows = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    sides = [rows.filter(F.col("label") == x).orderBy(F.xxhash64("doc_id")).limit(most // 2) for x in (0, 1)]
    ids = sides[0].unionByName(sides[1]).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")
