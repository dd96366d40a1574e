"""Lay token sequences out in a keyed random training order, as fixed-stride shards.

A Feistel network permutes sequence numbers; a result beyond the last number is
permuted again until it falls within range, so every sequence gets exactly one
slot and no sort by random values is needed.  A shard is a run of slots, each
of the same number of bytes: slot ``s`` begins at byte ``(s - first_slot) * stride``
of its shard, so a reader can go on from any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.llm.words import mix
from netsift.session import materialize

# Byte-level vocabulary: an id is a UTF-8 byte; these two never occur in UTF-8.
END, PADDING = 0xFF, 0xFE
ROUNDS = 6


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Permute sequence numbers below ``count``: distinct numbers get distinct slots."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))
    out = numbers.astype(np.uint64)
    away = np.ones(len(out), dtype=bool)
    while away.any():
        left, right = out[away] >> shift, out[away] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[away] = (left << shift) | right
        away = out >= np.uint64(count)
    return out.astype(np.int64)


def byte_sequences(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, part, tokens)``: each text's UTF-8 bytes and an end id, cut to ``length`` ids, the last part padded.

    A null or empty text is one sequence that holds the end id only.
    """
    ids = F.concat(F.coalesce(F.col("text"), F.lit("")).cast("binary"), F.lit(bytearray([END])))
    parts = docs.select("doc_id", ids.alias("ids")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), ((F.octet_length("ids") - 1) / length).cast("int")))
    )
    cut = F.expr(f"substring(ids, part * {length} + 1, {length})")
    return parts.select("doc_id", "part", F.rpad(cut, length, F.lit(bytearray([PADDING]))).alias("tokens"))


def training_shards(sequences: DataFrame, key: int, per_shard: int = 1024) -> DataFrame:
    """``(shard, first_slot, n_sequences, doc_ids, content)`` of ``sequences(doc_id, tokens)``.

    All ``tokens`` have one length.  ``content`` holds a shard's sequences end
    to end in slot order, and ``doc_ids`` the document of each.  Each task packs
    a range of consecutive shards.  The sequences
    are written once before they are numbered, so that a lost executor cannot
    renumber them.  The same table, key and task layout give the same order.
    """
    spark = sequences.sparkSession
    rows = materialize(sequences.select("doc_id", "tokens", F.monotonically_increasing_id().alias("row")), "sequences")
    task, within = F.shiftright("row", 33).alias("task"), F.col("row").bitwiseAND((1 << 33) - 1)
    counts = rows.groupBy(task).count()  # one row per writing task
    before = F.coalesce(F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("task", before.alias("before"))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(slots(numbers.to_numpy(zero_copy_only=False), total, key))

    placed = (
        rows.withColumn("task", F.shiftright("row", 33)).join(F.broadcast(starts), "task")
        .select("doc_id", "tokens", slot(F.col("before") + within).alias("slot"))
        .withColumn("shard", F.expr(f"slot div {per_shard}"))
    )
    partitions = max(1, min(total // per_shard + 1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, docs, tokens = None, [], []

        def packed() -> pa.RecordBatch:
            values = [[shard], [shard * per_shard], [len(docs)], [docs], [b"".join(tokens)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], names)

        names = ["shard", "first_slot", "n_sequences", "doc_ids", "content"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        for batch in batches:
            for at, doc, ids in zip(*(batch.column(x).to_pylist() for x in ("shard", "doc_id", "tokens"))):
                if at != shard and docs:
                    yield packed()
                    docs, tokens = [], []
                shard = at
                docs.append(doc)
                tokens.append(ids)
        if docs:
            yield packed()

    ordered = placed.repartitionByRange(partitions, "shard").sortWithinPartitions("slot").select("shard", "doc_id", "tokens")
    return ordered.mapInArrow(pack, "shard long, first_slot long, n_sequences long, doc_ids array<long>, content binary")


def sequences_from(shards: DataFrame, first_slot: int, length: int) -> DataFrame:
    """``(slot, doc_id, tokens)`` of all slots from ``first_slot`` on, to resume reading there; ``length`` is in bytes."""
    rows = shards.filter(F.col("first_slot") + F.col("n_sequences") > first_slot)
    rows = rows.select("first_slot", "content", F.posexplode("doc_ids").alias("at", "doc_id"))
    rows = rows.select((F.col("first_slot") + F.col("at")).alias("slot"), "doc_id", F.expr(f"substring(content, at * {length} + 1, {length})").alias("tokens"))
    return rows.filter(F.col("slot") >= first_slot)
