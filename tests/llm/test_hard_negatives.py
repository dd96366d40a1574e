"""Hard negatives against scoring all pairs, on small made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from netsift.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score int, copy string"


def _rows():
    """Made-up clusters with copies, ties, short vectors and values that take no part."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(900):
        vector = [x + rng.gauss(0, 0.15) for x in centres[rng.randrange(8)]]
        if i % 3 == 0:
            vector = centres[0]  # a third of the rows are copies
        if i % 50 == 7:
            vector = vector[:4]
        rows.append((i, [float(np.float32(x)) for x in vector], rng.randrange(4)))
    odd = [None, [], [1.0, None], [math.nan] * 6, [math.inf] * 6, [0.0] * 6]
    rows += [(1000 + i, x, 1) for i, x in enumerate(odd)] + [(1100, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    return rows


def _expected(rows, step):
    kept = [(i, v, y) for i, v, y in rows if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    whole = {i: (np.array([math.floor(256 * x) for x in v] + [0] * (6 - len(v)), dtype=np.int64), y) for i, v, y in kept}
    out = set()
    for a, (v, label) in whole.items():
        if a % step:
            continue
        scores = {i: int(v @ w) for i, (w, _) in whole.items()}
        order = sorted(whole, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and whole[i][1] == label][:5]:
            fit = [i for i in order if whole[i][1] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fit[:5], 1)}
    return out


def _frame(spark, rows):
    return spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)


def test_equal_to_scoring_all_pairs(spark):
    rows = _rows()
    found = hn.hard_negatives(_frame(spark, rows + rows[:40]), F.col("vec_id") % 20 == 0, block=60).collect()
    assert {tuple(r) for r in found} == _expected(rows, 20)
    assert len(found) == len({tuple(r) for r in found})


def test_empty_table(spark):
    assert hn.hard_negatives(_frame(spark, []), F.col("vec_id") % 20 == 0).count() == 0


def test_far_subtrees_are_left_out(spark):
    rng = np.random.default_rng(1)
    rows = np.floor(256 * (rng.normal(size=(40, 8))[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 8)) * 0.02))
    frame = spark.createDataFrame([(x.tobytes(),) for x in rows], "vector binary")
    tree = hn._measure(frame, hn._fit(rows, 100), 8)
    leaf, scores = hn._leaf_of(tree, rows), rows[:50] @ rows.T
    low, high = np.sort(scores, 1)[:, -10:-9], np.full((50, 1), np.inf)
    visited = {(a, x) for x, some in hn.reachable_leaves(tree, rows[:50], low, high) for a in some.tolist()}
    assert {(a, leaf[b]) for a, b in zip(*np.nonzero(scores >= low))} <= visited
    assert len(visited) < 0.4 * 50 * len(set(leaf.tolist()))
