"""Group documents whose word 5-shingle sets have a Jaccard similarity of 0.8 or more.

Exact join by adaptive multi-match prefixes.  All shingles have one global
order, rarest first; its counts come from a fixed-size sketch over every
document.  If two sets of sizes m >= n are similar enough, their first
``m - ceil(0.8 m) + k`` and ``n - ceil(0.8 n) + k`` shingles share at least
``k``.  A document whose rare shingles are all cheap gets ``k = 1``; one whose
prefix is full of frequent shingles gets a longer prefix and must share more of
it before its pair is verified.

Equal sets count as one.  Each shingle's least edited holder is compared with
all other holders first, which joins nearly all of a large group of copies with
one comparison per document; only pairs between the components that remain are
then looked for.  Every link between different sets is thus found or is between
documents already in one component.

Many documents can share a passage without being similar.  Where a shingle has
many holders, they are paired by size as well: how far down its prefix a
document holds the shingle bounds the size of its partners, so documents that
can't be similar never meet.  Of the component that most holders belong to,
members are paired with other components only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.llm.words import mix, shingle_sets
from netsift.operators.graph import component_labels
from netsift.session import materialize, small_batches

WIDTH = 5
# The sketch has SLABS * SLAB_SIZE counters: 4 MB, whatever the corpus holds.
SLABS, SLAB_SIZE = 64, 1 << 14
MATCHES = np.array([1, 2, 4, 8])
# Up to so many ids of documents in pairs (16 MB), the ids are broadcast and texts don't cross a shuffle.
BROADCAST_IDS = 2_000_000
# Shingles with more holders than this are paired by size too; sizes in one step differ by at most 2%.
FEW_HOLDERS, SIZE_STEP = 50, math.log(1.02)


def set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5BD1E995)).sum() + np.uint64(len(shingles))]))[0].view(np.int64))


def _sizes_and_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLABS * SLAB_SIZE, dtype=np.uint32)

    def count(sets: list[np.ndarray]) -> None:
        if sets:
            counts[:] += np.bincount(
                (np.concatenate(sets) % np.uint64(len(counts))).astype(np.int64), minlength=len(counts)
            ).astype(np.uint32)

    for batch in batches:
        ids, sizes, waiting, held = [], [], [], 0
        for _, shingles in shingle_sets(batch.column("text"), WIDTH):
            ids.append(set_id(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            waiting.append(shingles)
            held += len(shingles)
            if held > 1 << 20:
                count(waiting)
                waiting, held = [], 0
        count(waiting)
        nothing = pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *nothing],
            ["doc_id", "set_id", "n_shingles", "slab", "counts"],
        )
    slabs = [x.tobytes() for x in counts.reshape(SLABS, SLAB_SIZE)]
    empty = pa.nulls(SLABS, pa.int64())
    yield pa.RecordBatch.from_arrays(
        [empty, empty, empty, pa.array(range(SLABS), pa.int32()), pa.array(slabs, pa.binary())],
        ["doc_id", "set_id", "n_shingles", "slab", "counts"],
    )


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(SLAB_SIZE, dtype=np.uint64)
    for counts in rows["counts"]:
        total += np.frombuffer(counts, dtype=np.uint32)
    total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pd.DataFrame({"slab": rows["slab"].iloc[:1], "counts": [total.tobytes()]})


def _shingle_counts(slabs: DataFrame) -> np.ndarray:
    """Sum the tasks' counters: first within salted groups, then over them."""
    kind = "slab int, counts binary"
    some = slabs.withColumn("salt", F.pmod(F.xxhash64("counts"), F.lit(64)))
    some = some.groupBy("slab", "salt").applyInPandas(_add_up, kind)
    rows = some.groupBy("slab").applyInPandas(_add_up, kind).collect()
    total = np.zeros((SLABS, SLAB_SIZE), dtype=np.uint32)
    for row in rows:
        total[row.slab] = np.frombuffer(row.counts, dtype=np.uint32)
    return total.ravel()


def _prefix(shingles: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The shingles of the prefix, rarest first, and how many of them a partner must share."""
    n = len(shingles)
    load = counts[(shingles % np.uint64(len(counts))).astype(np.int64)]
    order = np.lexsort((shingles, load))
    need = -(-percent * n // 100)
    matches = MATCHES[need >= MATCHES]
    cost = np.cumsum(np.maximum(0.0, load[order] - usual))[n - need + matches - 1]
    k = int(matches[np.argmin(cost / matches + matches)])
    return shingles[order[: n - need + k]], k


def _postings(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """``(shingle, set_id, place)``: place packs the set's size, the shingle's rank and the matches asked for."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    usual = 2.0 * float(counts.mean()) + 4

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(parts):
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*parts)], ["shingle", "set_id", "place"]
            )

        for batch in batches:
            parts, held = [], 0
            for _, shingles in shingle_sets(batch.column("text"), WIDTH):
                if not len(shingles):
                    continue
                first, k = _prefix(shingles, shared.value, usual, percent)
                place = (len(shingles) << 32) + (np.arange(len(first), dtype=np.int64) << 4) + k
                parts.append((first.view(np.int64), np.full(len(first), set_id(shingles)), place))
                held += len(first)
                if held > 1 << 18:
                    yield batch_of(parts)
                    parts, held = [], 0
            if parts:
                yield batch_of(parts)

    return docs.select("text").mapInArrow(prefixes, "shingle long, set_id long, place long")


def _may_reach(x: str, y: str, percent: int) -> Column:
    """Whether a shingle can be among the first common ones that a similar pair must share.

    From it on, two sets have at most as many shingles in common as either has
    left.  Before it they have at most as many as either has shared ones
    (``before``), and fewer than the matches asked for, as more need not count.
    """
    column = lambda side, name: F.col(f"{side}.{name}")
    most_before = F.least(column(x, "before"), column(y, "before"), column(x, "k") - 1, column(y, "k") - 1)
    n_x, n_y = column(x, "n"), column(y, "n")
    most = most_before + F.least(n_x - column(x, "rank"), n_y - column(y, "rank"))
    return (F.least(n_x, n_y) * 100 >= F.greatest(n_x, n_y) * percent) & (most * (100 + percent) >= (n_x + n_y) * percent)


def _by_size(rows: DataFrame, percent: int) -> DataFrame:
    """``rows`` that may have partners, with ``own``, ``first`` and ``last``: their size step, and those where partners may be.

    A partner of size ``m`` needs ``rest >= percent / (100 + percent) * (n + m)``,
    where ``rest`` is what a document can still have in common with any other.
    """
    step = lambda size: F.floor(F.log(size) / SIZE_STEP + 1e-9).cast("int")
    rest = F.least("before", F.col("k") - 1) + F.col("n") - F.col("rank")
    largest = F.least(rest * (100 + percent) / percent - F.col("n"), F.col("n") * 100 / percent)
    first, last = step(F.col("n") * percent / 100), step(F.greatest(largest, F.lit(1e-3)))
    few = F.col("holders") <= FEW_HOLDERS
    steps = {"own": step(F.col("n")), "first": first, "last": last}
    return rows.withColumns({name: F.when(few, 0).otherwise(x) for name, x in steps.items()}).filter("first <= last")


def _across(shared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of set ids of different components that share as much of their prefixes as similar ones must."""
    labelled = shared.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    labelled = materialize(labelled, "labelled-shingles")
    holders = labelled.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    holders = holders.groupBy("shingle").agg(
        F.sum("n").alias("holders"), F.max_by("component", "n").alias("main"), F.count(F.lit(1)).alias("components")
    )
    labelled = _by_size(labelled.join(holders.filter("components > 1").drop("components"), "shingle"), percent)
    # Only documents outside the main component look for partners, so a large group of copies stays one row each.
    x, y = labelled.filter("component != main").withColumn("other", F.explode(F.sequence("first", "last"))).alias("x"), labelled.alias("y")
    same_place = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.other") == F.col("y.own")) & F.col("x.own").between(F.col("y.first"), F.col("y.last"))
    # Two documents outside the main component meet twice.
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    met = x.join(y, same_place & (F.col("x.component") != F.col("y.component")) & once & _may_reach("x", "y", percent))
    pairs = met.groupBy(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
    return pairs.agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("x.k", "y.k")).alias("k")).filter("shared >= k").select("a", "b")


def _similar(percent: int):
    """A function that keeps the pairs whose sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return similar


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sets, held = [], [], 0
        for _, shingles in shingle_sets(batch.column("text"), WIDTH):
            if len(shingles):
                ids.append(set_id(shingles))
                sets.append(shingles.tobytes())
                held += len(sets[-1])
            if held > 1 << 23:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["set_id", "shingles"])
                ids, sets, held = [], [], 0
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["set_id", "shingles"])


def verified_pairs(docs: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose whole sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = materialize(wanted.join(classes, "set_id").select("doc_id"), "pair-documents")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text")
    sets = texts.mapInArrow(_full_sets, "set_id long, shingles binary")
    sets = materialize(sets, "pair-sets").dropDuplicates(["set_id"])
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return materialize(pairs.join(left, "a").join(right, "b").mapInArrow(_similar(percent), "a long, b long"), "links")


def _labels(links: DataFrame) -> DataFrame:
    return component_labels(links).withColumnRenamed("vertex", "set_id")


def similar_document_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the least ``doc_id`` that links reach, the row's own
    included.  Words are runs of characters other than space and 0x09-0x0D,
    with A-Z in lower case.  A text of one to four words is one shingle; a null
    text or one without words has none and links with nothing.  Repeated rows
    stay repeated; an empty table gives an empty result.  Two documents link when
    ``100 * common >= percent * all`` for the shingles that both and either have.
    """
    small_batches(docs.sparkSession)
    first = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _sizes_and_counts, "doc_id long, set_id long, n_shingles long, slab int, counts binary"
        ),
        "shingle-sets",
    )
    sizes = first.filter("slab is null").drop("slab", "counts")
    counts = _shingle_counts(first.filter("slab is not null").select("slab", "counts"))
    classes = sizes.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    postings = _postings(docs, counts, percent)
    held_twice = postings.groupBy("shingle").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y")).filter("x < y")
    shared = postings.join(held_twice.select("shingle"), "shingle", "left_semi").dropDuplicates(["shingle", "set_id"])
    shared = shared.select(
        "shingle", "set_id",
        F.shiftright("place", 32).alias("n"),
        F.shiftright(F.col("place").bitwiseAND((1 << 32) - 1), 4).alias("rank"),
        F.col("place").bitwiseAND(15).alias("k"),
    )
    before = F.row_number().over(Window.partitionBy("set_id").orderBy("rank")) - 1
    shared = materialize(shared.withColumn("before", before), "shared-shingles")

    # The fullest holder of about one size: the most shingles from this one on, and the fewest rarer ones.
    band = F.floor(F.log("n") / math.log(1.1)).cast("int")
    fullest = F.max(F.struct((F.col("n") - F.col("rank")).alias("rest"), (-F.col("n")).alias("less"), "set_id", "rank", "n", "before", "k"))
    hubs = shared.groupBy("shingle", band.alias("band")).agg(fullest.alias("hub")).select("shingle", "band", "hub.*")
    x, y = shared.withColumn("band", F.explode(F.array(band, band + 1))).alias("x"), hubs.alias("y")
    same_place = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.band") == F.col("y.band"))
    near_hub = x.join(y, same_place & (F.col("x.set_id") != F.col("y.set_id")) & _may_reach("x", "y", percent)).select(
        F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")
    )
    tried = materialize(near_hub.distinct(), "hub-pairs")
    links = verified_pairs(docs, classes, tried, percent)
    labels = materialize(_labels(links), "labels")

    across = _across(shared, labels, percent).join(tried, ["a", "b"], "left_anti")
    across = materialize(across, "component-pairs")
    if not across.isEmpty():
        labels = _labels(links.unionByName(verified_pairs(docs, classes, across, percent)))

    grouped = classes.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = grouped.join(least, "component").select("set_id", "component_id")
    return sizes.join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` of each group of similar texts, that of the least ``doc_id``.

    Rows are told apart by a number written with them, so rows of different text
    stay even if their ``doc_id`` is null or shared.  Texts without words are
    similar to none; of such rows that repeat both ``doc_id`` and text, one stays.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_document_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("number"), "n_shingles", "component_id")
    known = rows.select(F.col(row).alias("number"), "doc_id", F.xxhash64("text").alias("digest"))
    repeated = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    members = groups.join(known, "number").select(
        "number", "doc_id",
        F.when(~repeated, F.col("component_id")).alias("component"),
        F.when(repeated, F.struct("doc_id", "digest")).alias("same"),
    )
    members = materialize(members, "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "number")).alias("first")
    kept = members.groupBy("component", "same").agg(first).select("first.number")
    others = materialize(members.select("number").join(kept, "number", "left_anti"), "similar-others")
    return rows.join(others, F.col(row) == F.col("number"), "left_anti").select(docs.columns)
