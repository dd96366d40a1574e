"""Mine hard negatives: rows of another label that score nearly as high as a row of the same label.

The rows are indexed by a geometric near-neighbour access tree.  Each node has
several split points, and a row goes to the nearest of them, so the regions are
cut by hyperplanes.  For every split point the node stores the range of its
distances to the rows below each sibling.  A search for scores in a window is a
search for distances in an annulus around the anchor; the triangle inequality
tells from one distance to a split point which subtrees can't reach it.  What
is left are leaves, which are scored in full, so results are exact.

The tree is fitted to a bounded sample, then Spark sends every row to its leaf.
Leaves are dealt in blocks of about ``BLOCK`` rows and anchors in groups of
about ``CHUNK``, so a task never holds more than one block and one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.session import materialize

SAMPLE = 16_384
SPLITS = 12
BLOCK, CHUNK = 4096, 1024
# Distances are square roots of exact integers; this covers their rounding.
SLACK = 1e-6
QUERY = "query string, label int, vector binary, low array<double>, high array<double>"


@dataclass
class Node:
    """Split points, and of the rows nearest to each: the child node, or -1 - leaf."""

    points: np.ndarray
    children: list[int]
    # Distances of point i to the rows below child j, and squared lengths of the latter.
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None
    shortest: np.ndarray | None = None
    longest: np.ndarray | None = None


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
    return np.sqrt(np.maximum(squares, 0))


def _split_points(rows: np.ndarray) -> np.ndarray:
    """Up to ``SPLITS`` rows far from each other, out of three times as many."""
    some = np.unique(rows[:: max(1, len(rows) // (3 * SPLITS))], axis=0)
    chosen, away = [0], _distances(some, some[:1])[:, 0]
    while len(chosen) < SPLITS and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(some, some[chosen[-1:]])[:, 0])
    return some[chosen]


def _fit(sample: np.ndarray, per_leaf: float) -> list[Node]:
    """The tree over a sample; node 0 is the root.  A tree without nodes is one leaf."""
    tree, leaves = [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        points = _split_points(rows) if len(rows) > per_leaf else rows[:0]
        if len(points) < 2:
            leaves += 1
            return -leaves
        node = Node(points, [])
        tree.append(node)
        place, nearest = len(tree) - 1, _distances(rows, points).argmin(1)
        node.children = [grow(rows[nearest == j]) for j in range(len(points))]
        return place

    grow(sample)
    return tree


def _descend(tree: list[Node], rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(node, row numbers, distances to its points, nearest point)`` for each node that rows pass."""
    waiting = [(0, np.arange(len(rows)))] if tree else []
    while waiting:
        at, some = waiting.pop()
        away = _distances(rows[some], tree[at].points)
        nearest = away.argmin(1)
        yield at, some, away, nearest
        for j, child in enumerate(tree[at].children):
            if child >= 0 and (nearest == j).any():
                waiting.append((child, some[nearest == j]))


def _leaf_of(tree: list[Node], rows: np.ndarray) -> np.ndarray:
    leaf = np.zeros(len(rows), dtype=np.int32)
    for at, some, _, nearest in _descend(tree, rows):
        leaf[some] = -1 - np.array(tree[at].children, dtype=np.int32)[nearest]
    return leaf


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), dtype=np.float64).reshape(-1, width)


def _whole_vectors(rows: DataFrame, width: int, scale: int) -> DataFrame:
    """``(vec_id, label, vector)`` with components ``floor(scale * x)``, for rows without null or non-finite values."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            values = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            row, begins = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            vectors = np.zeros((len(sizes), width))
            vectors[row, np.arange(len(row)) - begins[row]] = np.floor(values * scale) + 0.0  # no negative zero
            whole = np.isfinite(vectors).all(1)
            kept = batch.select(["vec_id", "label"]).filter(pa.array(whole))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([x.tobytes() for x in vectors[whole]], pa.binary())], ["vec_id", "label", "vector"])

    return rows.mapInArrow(convert, "vec_id long, label int, vector binary")


def _measure(rows: DataFrame, tree: list[Node], width: int) -> list[Node]:
    """The tree with the ranges of distances and lengths below every child, over all rows."""
    if not tree:
        return tree
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int, int], tuple[float, float]] = {}
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            lengths = (vectors * vectors).sum(1)
            for at, some, away, nearest in _descend(shared.value, vectors):
                for j in np.unique(nearest):
                    below = np.column_stack([away[nearest == j], lengths[some[nearest == j]]])
                    for i, (low, high) in enumerate(zip(below.min(0).tolist(), below.max(0).tolist())):
                        old = found.get((at, i, int(j)), (math.inf, -math.inf))
                        found[at, i, int(j)] = min(old[0], low), max(old[1], high)
        parts = [[*key, *value] for key, value in found.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in parts], kind) for i, kind in enumerate([pa.int32()] * 3 + [pa.float64()] * 2)], ["node", "i", "j", "low", "high"]
        )

    found = rows.select("vector").mapInArrow(ranges, "node int, i int, j int, low double, high double")
    for node in tree:
        n = len(node.points)
        node.nearest, node.farthest = np.full((n + 1, n), np.inf), np.full((n + 1, n), -np.inf)
    # One row for each two split points of a node, however many rows there are.
    for node, i, j, low, high in found.groupBy("node", "i", "j").agg(F.min("low"), F.max("high")).collect():
        tree[node].nearest[i, j], tree[node].farthest[i, j] = low, high
    for node in tree:
        (node.shortest, node.longest) = node.nearest[-1], node.farthest[-1]
        node.nearest, node.farthest = node.nearest[:-1], node.farthest[:-1]
    return tree


def reachable_leaves(tree: list[Node], anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(leaf, anchor numbers)``: where a row can score within one of the anchor's windows.

    ``low`` and ``high`` have a row for each anchor and a column for each window.
    """
    if not tree:
        yield 0, np.arange(len(anchors))
        return
    lengths = (anchors * anchors).sum(1)
    waiting = [(0, np.arange(len(anchors)))]
    while waiting:
        at, some = waiting.pop()
        node = tree[at]
        away = _distances(anchors[some], node.points)
        for j, child in enumerate(node.children):
            if node.longest[j] < 0:  # no row came here
                continue
            least = np.maximum(away - node.farthest[:, j], node.nearest[:, j] - away).max(1)
            most = (away + node.farthest[:, j]).min(1)
            near = lengths[some, None] + node.shortest[j] - 2 * high[some]
            far = lengths[some, None] + node.longest[j] - 2 * low[some]
            meets = (np.sqrt(np.maximum(near, 0)) <= most[:, None] + SLACK) & (far >= 0) & (np.sqrt(np.maximum(far, 0)) >= least[:, None] - SLACK)
            there = some[(meets & (low[some] <= high[some])).any(1)]
            if len(there):
                if child < 0:
                    yield -1 - child, there
                else:
                    waiting.append((child, there))


def _numbers(lists: pa.Array) -> np.ndarray:
    return np.array(lists.to_pylist(), dtype=np.float64).reshape(len(lists), -1)


class _Index:
    """Rows dealt to the leaves of a fitted tree."""

    def __init__(self, rows: DataFrame, width: int, copies: int, block: int) -> None:
        self.width = width
        # Of rows equal in vector and label, none but the first few can be among the best.
        copy = F.dense_rank().over(Window.partitionBy("same").orderBy("vec_id"))
        rows = rows.withColumn("copy", copy).filter(F.col("copy") <= copies).dropDuplicates(["same", "vec_id"])
        rows = materialize(rows, "index-rows")
        sample = rows.filter("copy = 1").orderBy("same").limit(SAMPLE).select("vector").toArrow().column("vector")
        per_leaf = max(8.0, block * len(sample) / max(1, rows.count()))
        self.tree = _measure(rows, _fit(_matrix(sample, width), per_leaf), width)
        tree = self.shared = rows.sparkSession.sparkContext.broadcast(self.tree)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = pa.array(_leaf_of(tree.value, _matrix(batch.column("vector"), width)), pa.int32())
                yield pa.RecordBatch.from_arrays([leaf, *batch.columns], ["leaf", *batch.schema.names])

        rows = materialize(rows.select("vec_id", "label", "vector").mapInArrow(place, "leaf int, vec_id long, label int, vector binary"), "leaf-rows")
        # One row for each leaf of the tree, whose size the sample bounds.
        self.leaves = F.broadcast(rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")))
        self.rows = rows.join(self.leaves, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")

    def best(self, queries: DataFrame, same_label: bool, most: int, own_leaf: bool = False) -> DataFrame:
        """``(query, window, place, vec_id, score)``: the ``most`` best rows in each window of ``queries``."""
        tree, width = self.shared, self.width

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                anchors = _matrix(batch.column("vector"), width)
                if own_leaf:
                    leaf = _leaf_of(tree.value, anchors)
                    found = [(x, np.flatnonzero(leaf == x)) for x in np.unique(leaf).tolist()]
                else:
                    found = reachable_leaves(tree.value, anchors, _numbers(batch.column("low")), _numbers(batch.column("high")))
                for leaf, some in found:
                    there = batch.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays([pa.array([leaf] * len(some), pa.int32()), *there.columns], ["leaf", *there.schema.names])

        chunks = max(1, math.ceil(queries.count() / CHUNK))
        asked = queries.mapInArrow(visits, f"leaf int, {QUERY}").join(self.leaves, "leaf")
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        asked = asked.withColumn("chunk", F.pmod(F.xxhash64("query"), F.lit(chunks)).cast("int"))
        rows = self.rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

        def scored(asked: pa.Table, rows: pa.Table) -> pa.Table:
            parts = []
            if len(asked) and len(rows):
                vectors, ids, labels = _matrix(rows["vector"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                for start in range(0, len(asked), 256):
                    some = asked.slice(start, 256)
                    scores = _matrix(some["vector"], width) @ vectors.T
                    allowed = (some["label"].to_numpy()[:, None] == labels) == same_label
                    low, high = _numbers(some["low"].combine_chunks()), _numbers(some["high"].combine_chunks())
                    for window in range(low.shape[1]):
                        inside = allowed & (scores >= low[:, window, None]) & (scores <= high[:, window, None])
                        parts.append(_first(np.where(inside, scores, -np.inf), ids, most, window, some["query"]))
            kinds = {"query": pa.string(), "window": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()}
            return pa.concat_tables(parts) if parts else pa.table({k: pa.array([], v) for k, v in kinds.items()})

        key = ["leaf", "block", "chunk"]
        found = asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(scored, "query string, window int, vec_id long, score long")
        place = F.row_number().over(Window.partitionBy("query", "window").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("place", place).filter(F.col("place") <= most)


def _first(scores: np.ndarray, ids: np.ndarray, most: int, window: int, queries: pa.ChunkedArray) -> pa.Table:
    """The ``most`` highest finite scores of every row, ties by least id."""
    least = np.partition(scores, -most, axis=1)[:, -most, None] if scores.shape[1] > most else -np.inf
    row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    row, column = row[kept], column[kept]
    found = [queries.take(pa.array(row)), pa.array(np.full(len(row), window), pa.int32()), pa.array(ids[column]), pa.array(scores[row, column].astype(np.int64))]
    return pa.table(found, names=["query", "window", "vec_id", "score"])


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, block: int = BLOCK
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from ``rows(vec_id, embedding, label)``.

    A score is the inner product with the anchor of components
    ``floor(scale * x)``, exact while it stays under 2**53.  Rows that meet the
    condition ``anchors`` are anchors; the ``positives`` best other rows of their
    label are their positives.  To each positive belong the ``negatives`` best
    rows of other labels that score at most as high and at least
    ``least_percent`` % as high.  Ties go to the smaller ``vec_id``.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part.  A vector shorter than the longest counts as
    followed by zeros.  Repeated rows count once.  An anchor whose positives have
    no such negatives is absent; an empty table gives no rows.
    """
    usable = rows.filter("vec_id is not null and label is not null and embedding is not null")
    width = max(1, usable.agg(F.max(F.size("embedding"))).first()[0] or 1)
    whole = _whole_vectors(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding"), width, scale)
    whole = materialize(whole.withColumn("same", F.concat(F.md5("vector"), F.col("label").cast("string"))), "whole-vectors")
    index = _Index(whole, width, positives + 1, block)

    asking = whole.filter(anchors)
    queries = asking.groupBy(F.col("same").alias("query")).agg(F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
    bounds = lambda low, high: [low.cast("array<double>").alias("low"), high.cast("array<double>").alias("high")]
    everything = bounds(F.array(F.lit(-math.inf)), F.array(F.lit(math.inf)))
    queries = materialize(queries.select("query", "label", "vector", *everything), "anchors")

    # The anchor itself can be among the best of its label, so one more is looked for.
    nearby = index.best(queries, True, positives + 1, own_leaf=True).filter(F.col("place") == positives + 1)
    floor = nearby.select("query", F.col("score").cast("double").alias("floor"))
    above = F.array(F.coalesce("floor", F.lit(-math.inf)))
    closer = queries.join(floor, "query", "left").select("query", "label", "vector", *bounds(above, F.array(F.lit(math.inf))))
    best = index.best(materialize(closer, "anchor-floors"), True, positives + 1)
    best = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    best = materialize(best, "positives")

    # One window for each positive; places without one get a window that holds nothing.
    scores = [F.get("best.score", F.lit(i)) for i in range(positives + 1)]
    low = F.array(*[F.coalesce(F.ceil(x * least_percent / 100).cast("double"), F.lit(math.inf)) for x in scores])
    high = F.array(*[F.coalesce(x.cast("double"), F.lit(-math.inf)) for x in scores])
    windows = queries.drop("low", "high").join(best, "query").select("query", "label", "vector", *bounds(low, high))
    worse = index.best(materialize(windows, "anchor-windows"), False, negatives).select(
        "query", F.col("window"), F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("anchor_id")), 1, positives)
    pairs = asking.select(F.col("vec_id").alias("anchor_id"), F.col("same").alias("query")).distinct().join(best, "query")
    pairs = pairs.select("anchor_id", "query", F.explode(others).alias("positive")).select(
        "anchor_id", "query", (F.col("positive.place") - 1).alias("window"), F.col("positive.vec_id").alias("positive_id"), F.col("positive.score").alias("positive_score")
    )
    return pairs.join(worse, ["query", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
