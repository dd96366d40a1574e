"""Fingerprint documents with threshold-scaled sketches of their word 5-shingles.

A fingerprint keeps every distinct shingle hash below a fixed fraction of the
hash range, so it grows with the text and fingerprints of very unequal texts
compare without bias.  A text too short to have ``LEAST`` such hashes keeps its
``LEAST`` smallest ones instead, if it has that many.  Fingerprints merge: keep
of the union what the same rule keeps.  All work is in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRACTION = 16
LEAST = 32
_RANGE = (1 << 63) - 1
_BELOW = (1 << 63) // FRACTION


def sketch(text: Column) -> Column:
    """Sorted array of the hashes kept of a text; a null text counts as empty, and has none.

    Words are lower-cased runs without white space.  One to four words make one shingle.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(h) - 5),
            lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(5))).bitwiseAND(_RANGE),
        )
        short = F.when(F.size(h) > 0, F.array(F.xxhash64(h).bitwiseAND(_RANGE))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(h) >= 5, runs).otherwise(short)

    def kept(all_hashes: Column) -> Column:
        below = F.array_distinct(F.filter(all_hashes, lambda x: x < _BELOW))
        smallest = F.slice(F.sort_array(F.array_distinct(all_hashes)), 1, LEAST)
        return _bind(below, lambda b: F.when(F.size(b) >= LEAST, F.sort_array(b)).otherwise(smallest))

    return _bind(hashed, lambda h: _bind(shingles(h), kept))


def _bind(value: Column, then) -> Column:
    """``then(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _covers(fingerprint: Column) -> Column:
    """Up to where a fingerprint holds every hash of its text."""
    size = F.size(fingerprint)
    return (
        F.when(size < LEAST, F.lit(_RANGE))
        .when(size == LEAST, F.greatest(F.element_at(fingerprint, -1), F.lit(_BELOW - 1)))
        .otherwise(F.lit(_BELOW - 1))
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1; two empty texts are alike."""
    most = F.least(_covers(a), _covers(b))
    both = F.size(F.filter(F.array_intersect(a, b), lambda x: x <= most))
    either = F.size(F.filter(a, lambda x: x <= most)) + F.size(F.filter(b, lambda x: x <= most)) - both
    return F.when(a == b, 1.0).when(either == 0, 0.0).otherwise(both / either)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of text ``a``'s shingles that text ``b`` has, 0 to 1; an empty text is in any."""
    most = F.least(_covers(a), _covers(b))
    own = F.size(F.filter(a, lambda x: x <= most))
    both = F.size(F.filter(F.array_intersect(a, b), lambda x: x <= most))
    return F.when(own == 0, (F.size(a) == 0).cast("double")).otherwise(both / own)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), ",")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``: a struct of ``columns`` of the row after it by falling ``doc_id``.

    The first row follows the last.  Rows are dealt into ranges of ids whose
    upper ends are ids of the table; the row at an upper end goes also to the
    range above, as that one's last neighbour.  So each row moves once, and no
    range is sorted with another.  Null ids come last; rows of one id are in
    the order of ``columns``.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", steps, 20 * ranges)).first()
    tops = sorted({found[0], *(found[1] or [])} - {None}, reverse=True)
    if not tops:
        tops = [0]
    # Ranges are found in two steps: among every 32nd upper end, then among the 32 from there.
    coarse = F.array(*(F.lit(x).cast("long") for x in tops[::32]))
    fine = F.array(*(F.array(*(F.lit(x).cast("long") for x in tops[i : i + 32])) for i in range(0, len(tops), 32)))
    block = F.size(F.filter(coarse, lambda x: x >= F.col("doc_id")))
    at = (block - 1) * 32 + F.size(F.filter(F.element_at(fine, block), lambda x: x >= F.col("doc_id"))) - 1
    last = len(tops) - 1
    placed = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), last).otherwise(at))
    is_top = F.coalesce(F.element_at(F.array(*(F.lit(x).cast("long") for x in tops)), F.col("_range") + 1) == F.col("doc_id"), F.lit(False))
    above = F.when(F.col("_range") == 0, last).otherwise(F.col("_range") - 1)
    here, guest = F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")), F.struct(above.alias("range"), F.lit(1).alias("guest"))
    dealt = placed.withColumn("_to", F.explode(F.when(is_top, F.array(here, guest)).otherwise(F.array(here)))).drop("_range")
    order = Window.partitionBy("_to.range").orderBy(F.col("_to.guest"), F.col("doc_id").desc_nulls_last(), *columns)
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).filter("_to.guest = 0").drop("_to")


def edited_pairs(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    The edited text has its last half (rounded down) replaced by as many first
    characters of the next document, or all if that is shorter.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("print", sketch(F.col("text")))
    pairs = with_next(own, ["text", "print"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - char_length(text) div 2)"), F.substring("next.text", F.lit(1), half))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "print", F.col("next.print").alias("next_print"))
    pairs = pairs.withColumn("edited_print", sketch(F.col("edited")))
    return pairs.select(
        "doc_id", "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        containment(F.col("edited_print"), F.col("print")).alias("edited_in_text"),
    )
