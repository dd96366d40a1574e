"""The Merkle manifest against a plain tree over small made-up rows."""

import hashlib
import random

from pyspark.sql import functions as F

from netsift.llm import manifest

SCHEMA = "doc_id long, source string, text string, leaf string, place int"
FIELDS = ["doc_id", "source", "text"]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:3]))


def _tree(leaves):
    """The root, and for every leaf the siblings left and right on each level."""
    proofs, where, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for proof, at in zip(proofs, where):
            run = runs[at // 3]
            proof.append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
        where = [at // 3 for at in where]
        level = [_digest("".join(run)) for run in runs]
    return level[0], proofs


def _expected(rows):
    first = lambda x: (x is not None, x if not isinstance(x, str) else x.encode())
    groups = {}
    for row in sorted(rows, key=lambda r: (first(r[1]), first(r[0]), _leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [_tree([_leaf(r) for r in group]) for group in groups.values()]
    root, tops = _tree([subroot for subroot, _ in trees])
    return sorted(
        (_leaf(row), subroot, root, tuple(proof + top))
        for group, (subroot, proofs), top in zip(groups.values(), trees, tops)
        for row, proof in zip(group, proofs)
    )


def _found(spark, rows):
    out = manifest.manifest(spark.createDataFrame(rows, SCHEMA), "source", "doc_id", FIELDS)
    out = out.withColumn("same", manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root"))
    got = out.collect()
    assert all(r.same for r in got)
    return sorted((r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in got)


def test_proofs_match_a_plain_tree(spark):
    rng = random.Random(3)
    sizes = {"a": 1, "b": 3, "é": 10, None: 28, "": 2, "hot": manifest.BLOCK * 2 + 5, "Z": manifest.BLOCK}
    rows = [(rng.randrange(10**6), s, rng.choice(["x\ny", "", None, "ß" * 50]), "clash", 1) for s, n in sizes.items() for _ in range(n)]
    rows += [(None, "a", "no id", None, None)] + [(7, "b", "repeated", None, None)] * 3
    assert _found(spark, rows) == _expected(rows)


def test_more_groups_than_a_block_holds(spark):
    rows = [(i, f"s{i % (manifest.BLOCK + 9)}", "t", None, None) for i in range(manifest.BLOCK * 2)]
    assert _found(spark, rows) == _expected(rows)


def test_single_row_and_empty_table(spark):
    assert _found(spark, [(1, None, "t", None, None)]) == [(_leaf((1, None, "t")),) * 3 + ((),)]
    assert _found(spark, []) == []


def test_an_altered_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", f"text {i}", None, None) for i in range(20)], SCHEMA)
    altered = manifest.row_digest([F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!"))])
    rows = manifest.manifest(docs, "source", "doc_id", FIELDS, keep={"altered": altered})
    assert rows.filter(manifest.folded(F.col("row.altered"), F.col("proof")) == F.col("root")).count() == 0
