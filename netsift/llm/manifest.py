"""Merkle manifest of a table: one root digest, and for every row the proof that it belongs to it.

The rows of each group form a tree, and the groups' roots form one more tree.
A row's place in its group, written in digits of base ``ARITY``, tells its way
down.  Inside a block of ``BLOCK`` rows these digits are grouped away one after
another, each time nesting the child structs in their parent's, without a
shuffle in between.  A final ``transform`` and ``explode`` of the nested struct
emits the proofs.  Only the digests of whole blocks go on to the next blocks
above, so no task ever holds a whole group; what lies above a block comes back
as one row a block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.session import materialize

ARITY = 3
DIGITS = 5
BLOCK = ARITY**DIGITS
PROOF = "array<struct<left: string, right: string>>"


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each as its UTF-8 byte count, a colon and its text; ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def sibling_digests(proof: Column) -> Column:
    """All digests of a proof as one text, from the lowest level up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``: their place from 0 in the whole table's order, found in range partitions."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = materialize(placed, "ordered-rows").withColumn("part", F.shiftright("place", 33))
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    # One row for each partition, however many rows there are.
    before = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(before), "part").withColumn("number", number).drop("part", "place", "before")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(tree, size, block, node)`` from ``(tree, size, place, digest, row)``: each block as one nested struct.

    ``size`` is the number of nodes in the tree.  A level on which the tree has
    only one node left changes no digest.
    """
    digits = [F.expr(f"int(place div {ARITY**i} % {ARITY})").alias(f"digit{i}") for i in range(DIGITS)]
    block = F.expr(f"place div {BLOCK}").alias("block")
    rolled = nodes.select("tree", "size", block, *digits, F.struct("digest", "row").alias("node")).repartition("tree", "block")
    for i in range(DIGITS):
        keys = ["tree", "size", "block", *[f"digit{j}" for j in range(i + 1, DIGITS)]]
        run = F.array_sort(F.collect_list(F.struct(f"digit{i}", "node")))
        rolled = rolled.groupBy(*keys).agg(run.alias("run")).withColumn("children", F.col("run.node"))
        digests = F.col("children.digest")
        digest = F.when(F.col("size") > ARITY**i, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0])
        rolled = rolled.select(*keys, F.struct(digest.alias("digest"), "children").alias("node"))
    return materialize(rolled, "tree-blocks")


def _rows_below(node: Column, size: Column, above: Column, level: int = DIGITS - 1) -> Column:
    """Every row below a node of a block, with the siblings on its way up."""
    children = node["children"]
    digests = children["digest"]

    def below(child: Column, i: Column) -> Column:
        left, right = F.slice(digests, F.lit(1), i), F.slice(digests, i + 2, F.lit(ARITY))
        step = F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))
        proof = F.concat(F.when(size > ARITY**level, step).otherwise(F.array().cast(PROOF)), above)
        if level:
            return _rows_below(child, size, proof, level - 1)
        return F.array(F.struct(child["digest"].alias("leaf"), child["row"].alias("row"), proof.alias("proof")))

    return F.flatten(F.transform(children, below))


def _proofs(blocks: DataFrame) -> DataFrame:
    """``(tree, top, leaf, row, proof)`` of every row in ``blocks(..., above, top)``."""
    rows = F.explode(_rows_below(F.col("node"), F.col("size"), F.col("above")))
    return blocks.select("tree", "top", rows.alias("found")).select("tree", "top", "found.*")


def _topped(blocks: DataFrame, largest: int) -> DataFrame:
    """``blocks`` with ``top``, the root of their tree, and ``above``, the siblings between the two."""
    if largest <= BLOCK:
        return blocks.withColumn("above", F.array().cast(PROOF)).withColumn("top", F.col("node.digest"))
    size = F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size")
    upper = blocks.select("tree", size, F.col("block").alias("place"), F.col("node.digest").alias("digest"), F.struct("block").alias("row"))
    paths = _proofs(_topped(_blocks(upper), math.ceil(largest / BLOCK)))
    return blocks.join(paths.select("tree", "row.block", F.col("proof").alias("above"), "top"), ["tree", "block"])


def manifest(docs: DataFrame, group: str, key: str, fields: list[str], keep: dict[str, Column] | None = None) -> DataFrame:
    """``(row, leaf, subroot, root, proof)`` for every row of ``docs``.

    ``leaf`` is the digest of ``fields``.  Leaves ascend by ``key`` within each
    value of ``group``; every ``ARITY`` in a row become the digest of their
    texts, until one is left, the ``subroot``.  Subroots ascend by group, null
    first, and lead to ``root`` alike.  ``proof`` lists the sibling digests left
    and right of the row's way up, the lowest first.  ``row`` holds the columns
    of ``keep``, so no name clashes with those of ``docs``.

    A null key comes first; rows of equal keys stand in the order of their
    digests, so repeated rows change nothing but the count.  The only row of the
    only group is its own root, with an empty proof.  An empty table gives no rows.
    """
    kept = F.struct(*[column.alias(name) for name, column in (keep or {key: F.col(key)}).items()])
    leaves = docs.select(
        F.col(group).cast("string").alias("group"), F.col(key).alias("key"), row_digest([F.col(x) for x in fields]).alias("digest"), kept.alias("row")
    )
    leaves = _numbered(materialize(leaves, "leaves"), "group", "key", "digest")
    groups = leaves.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.min("number").alias("first"))
    groups = materialize(_numbered(groups, "group").withColumnRenamed("number", "tree"), "groups")
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()

    numbers = groups.select(F.col("group").alias("of"), "size", "first", "tree")
    nodes = leaves.join(numbers, F.col("group").eqNullSafe(F.col("of")))
    blocks = _topped(_blocks(nodes.select("tree", "size", (F.col("number") - F.col("first")).alias("place"), "digest", "row")), largest)
    subroots = blocks.filter("block = 0").select(
        F.lit(0).alias("tree"), F.lit(n_groups).alias("size"), F.col("tree").alias("place"), F.col("top").alias("digest"), F.struct("tree").alias("row")
    )
    roots = _proofs(_topped(_blocks(subroots), n_groups))
    roots = roots.select(F.col("row.tree").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("to_root"))
    joined = blocks.join(roots, "tree").withColumn("above", F.concat("above", "to_root"))
    rows = F.explode(_rows_below(F.col("node"), F.col("size"), F.col("above")))
    return joined.select("root", F.col("top").alias("subroot"), rows.alias("found")).select("found.row", "found.leaf", "subroot", "root", "found.proof")
