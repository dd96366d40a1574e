"""Find near-duplicate documents by MinHash sketches, and confirm every pair on full sets.

A sketch fills ``BINS`` coordinates by rounds of hashed placement: in a round
every shingle falls in one bin, and a bin keeps the least hash of the first
round that reaches it.  After ``BINS`` rounds, bin after bin takes the least hash
of all shingles, so none stays empty.  Long documents are done after one or two
rounds, and the share of equal coordinates is as concentrated around the
similarity as with independent hashes.

Bands of ``BAND`` coordinates are buckets.  Two sets with a similarity of 0.85
share none of the 32 buckets once in 4 million times.  In each bucket all members
are first compared with the one that meets the most others, which joins large
groups of copies with one comparison each.  Only members of different components
are then paired.  Buckets that would still need too many pairs hold documents
with a common passage; the exact prefix join does these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm import jaccard_join
from netsift.llm.words import mix, shingle_sets
from netsift.operators.graph import component_labels
from netsift.session import materialize, small_batches

WIDTH, PERCENT = 5, 85
BINS, BAND = 192, 6
# Pairs that one bucket may form; beyond it the prefix join looks for links.
CROWDED = 400
_EMPTY = np.uint64(2**64 - 1)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for every non-empty set of hashes."""
    table = np.full((len(sets), BINS), _EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    for turn in range(2 * BINS):
        open_rows = (table == _EMPTY).any(1)
        going = open_rows[owner]
        owner, values = owner[going], values[going]
        if not len(owner):
            break
        hashed = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        # The round comes first, so a later one never replaces an earlier one.
        key = (np.uint64(turn) << np.uint64(55)) | (hashed >> np.uint64(9))
        place = (hashed % np.uint64(BINS)).astype(np.int64) if turn < BINS else np.full(len(owner), turn - BINS)
        np.minimum.at(table.reshape(-1), owner * BINS + place, key)
    return table


def _buckets(table: np.ndarray) -> np.ndarray:
    """A hash for every band of every sketch."""
    bands = table.reshape(len(table), BINS // BAND, BAND)
    out = np.arange(BINS // BAND, dtype=np.uint64) + np.zeros((len(table), 1), np.uint64)
    for i in range(BAND):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, i])
    return out.view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, set_id, n_shingles, buckets)`` for every row."""
    for batch in batches:
        ids, sizes, buckets, waiting = [], [], [], []

        def flush() -> None:
            buckets.extend(_buckets(sketches(waiting)))
            waiting.clear()

        held = 0
        for _, shingles in shingle_sets(batch.column("text"), WIDTH):
            sizes.append(len(shingles))
            ids.append(jaccard_join.set_id(shingles) if len(shingles) else None)
            if len(shingles):
                waiting.append(shingles)
                held += len(shingles)
            if held > 1 << 17:
                flush()
                held = 0
        flush()
        filled = iter(buckets)
        lists = [next(filled) if n else None for n in sizes]
        columns = [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(lists, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "n_shingles", "buckets"])


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _sizes_fit(x: str, y: str):
    return F.least(x, y) * 100 >= F.greatest(x, y) * PERCENT


def _crowd_links(docs: DataFrame, classes: DataFrame, crowd: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join the components of the documents in ``crowd(set_id)``, by the exact prefix join."""
    members = materialize(crowd.distinct().join(classes.select("set_id", "doc_id"), "set_id"), "crowded-sets")
    texts = docs.select("doc_id", "text").join(members.select("doc_id"), "doc_id", "left_semi")
    groups = jaccard_join.similar_document_groups(texts, PERCENT).select("doc_id", "component_id").distinct()
    found = groups.join(members, "doc_id").groupBy("component_id", "set_id").agg(F.lit(1).alias("one"))
    first = found.groupBy("component_id").agg(F.min("set_id").alias("first"))
    return found.join(first, "component_id").filter("first < set_id").select(F.col("first").alias("a"), F.col("set_id").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents whose sets of word 5-shingles have a similarity of 0.85 or more
    are linked; ``component_id`` is the least ``doc_id`` that links reach, the
    row's own included, and ``kept`` marks that document.  Words are runs of
    characters other than space and 0x09-0x0D, with A-Z in lower case.  A text
    of one to four words is one shingle; a null text or one without words has
    none and links with nothing.  Repeated rows stay repeated.  A row without an
    id is grouped with equal texts only.  An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    kind = "doc_id long, set_id long, n_shingles long, buckets array<long>"
    sketched = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketched, kind), "sketches")
    classes = sketched.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n"), F.any_value("buckets").alias("buckets")
    )
    classes = materialize(classes, "distinct-sets")

    members = classes.select("set_id", "n", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    members = materialize(members.join(sizes, "bucket"), "bucket-members")
    met = members.groupBy("set_id").agg(F.sum("members").alias("met"))
    members = materialize(members.join(met, "set_id"), "bucket-members")
    hubs = members.groupBy("bucket").agg(F.max(F.struct("met", "set_id", "n")).alias("hub"))
    tried = members.join(hubs, "bucket").filter((F.col("set_id") != F.col("hub.set_id")) & _sizes_fit("n", "hub.n"))
    tried = materialize(tried.select(*_pair("set_id", "hub.set_id")).distinct(), "hub-pairs")
    links = jaccard_join.verified_pairs(docs, classes, tried, PERCENT)
    labels = materialize(component_labels(links).withColumnRenamed("vertex", "set_id"), "labels")

    labelled = members.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    labelled = materialize(labelled.select("bucket", "set_id", "n", "component"), "labelled-members")
    parts = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("part")).groupBy("bucket")
    parts = parts.agg(F.sum("part").alias("all"), F.max(F.struct("part", "component")).alias("main")).filter("all > main.part")
    apart = labelled.join(parts.select("bucket", F.col("main.component").alias("main"), (F.col("all") * (F.col("all") - F.col("main.part"))).alias("pairs")), "bucket")
    apart = materialize(apart, "members-apart")
    x, y = apart.filter(f"pairs <= {CROWDED} and component != main").alias("x"), apart.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    across = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component")) & once & _sizes_fit("x.n", "y.n"))
    across = materialize(across.select(*_pair("x.set_id", "y.set_id")).distinct().join(tried, ["a", "b"], "left_anti"), "pairs-apart")
    more = [jaccard_join.verified_pairs(docs, classes, across, PERCENT)] if not across.isEmpty() else []
    crowd = apart.filter(f"pairs > {CROWDED}").select("set_id")
    if not crowd.isEmpty():
        more.append(_crowd_links(docs, classes, crowd))
    if more:
        for found in more:
            links = links.unionByName(found)
        labels = component_labels(links).withColumnRenamed("vertex", "set_id")

    grouped = classes.select("set_id", "doc_id").join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = grouped.join(least, "component").select("set_id", "component_id")
    found = sketched.drop("buckets").join(ids, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
