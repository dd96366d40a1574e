"""Text jobs: lemma sets, dictionary matching, case folding for keyword hits, and chunking.

These run as JVM expressions and joins over the page text column; only case
folding, which Spark lacks, runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.functions.text import WORD_PATTERN, tokens, ustrip
from netsift.session import materialize

NOUN_TAGS = ("NOUN", "PROPN")


def noun_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(form, lemma)`` pairs of nouns and proper nouns."""
    return (
        lexicon.filter(F.col("pos").isin(*NOUN_TAGS))
        .select("form", "lemma")
        .distinct()
    )


def lemma_sets(texts: DataFrame, key: str, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct noun lemmas per text: ``(key, lemma)``.

    Tokens are maximal runs of Unicode letters, digits or '_', lower-cased;
    each token yields every noun lemma the lexicon lists for it.  Distinct
    tokens are taken per text before the lexicon join, so a long page costs
    one join row per distinct word.
    """
    toks = (
        texts.select(key, F.explode(F.array_distinct(tokens(text_col, WORD_PATTERN))).alias("form"))
    )
    return toks.join(noun_lexicon(lexicon), "form").select(key, "lemma").distinct()


def clean_terms(terms: DataFrame) -> DataFrame:
    """Dictionary terms trimmed of Unicode white space, lower-cased, distinct, non-empty."""
    cleaned = terms.select(F.lower(ustrip("term")).alias("term"))
    return cleaned.filter(F.length("term") > 0).distinct()


def term_lemmas(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(term, lemma)`` for every cleaned term; terms with no noun lemma are absent."""
    return lemma_sets(clean_terms(terms), "term", lexicon, text_col="term")


def dictionary_match(page_lemmas: DataFrame, key: str, term_lemma: DataFrame) -> DataFrame:
    """``(key, term, n_shared)`` for every text and term sharing a lemma.

    An equi join on the lemma, then a count per pair: one shared lemma is
    enough for a match.
    """
    return (
        page_lemmas.join(term_lemma, "lemma")
        .groupBy(key, "term")
        .agg(F.count("*").cast("int").alias("n_shared"))
    )


def ranked_search(texts: DataFrame, key: str, queries: DataFrame, query: str, k: int) -> DataFrame:
    """``(query, rank, key, score)``: the k texts that fit each query best, by BM25 (k1 = 1.2, b = 0.75).

    A query's score adds up over its distinct words.  Texts are tokenised once;
    of their words only those of some query are counted.  Ties, after rounding to
    9 decimals, go by ``key``; texts without any of a query's words don't appear.
    """
    words = materialize(texts.select(key, tokens("text").alias("words")), "text-words")
    n_texts, mean_length = words.agg(F.count(F.lit(1)), F.coalesce(F.avg(F.size("words")), F.lit(0.0))).first()
    wanted = queries.select(query, F.explode(F.array_distinct(tokens(query))).alias("word"))
    counts = materialize(
        words.select(key, F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(wanted.select("word").distinct(), "word", "left_semi")
        .groupBy(key, "length", "word").agg(F.count(F.lit(1)).alias("tf")),
        "word-counts",
    )
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (n_texts - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * 2.2 * F.col("tf") / (F.col("tf") + 0.3 + 0.9 * F.col("length") / F.lit(mean_length))
    scores = (
        counts.join(wanted.join(spread, "word"), "word")
        .groupBy(query, key).agg(F.sum(weight).alias("score"))
    )
    best_first = Window.partitionBy(query).orderBy(F.round("score", 9).desc(), key)
    return scores.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select(query, "rank", key, "score")


def case_fold(text: Column) -> Column:
    """Full Unicode case folding, as ``str.casefold``: 'Straße' folds to 'strasse'.

    Spark has only ``lower`` and ``upper``, which leave 'ß' and the final sigma apart.
    """

    @F.arrow_udf("string")
    def fold(texts: pa.Array) -> pa.Array:
        return pa.array((None if t is None else t.casefold() for t in texts.to_pylist()), pa.string())

    return fold(text)


def keywords_within(text: Column, keywords: list[str]) -> Column:
    """``array<string>``: the keywords whose full case folding is part of the case-folded text.

    An automaton of all keywords reads each text once, however many there are.
    Every text holds the empty keyword; a null text holds none.
    """
    by_fold: dict[str, list[str]] = {}
    for keyword in dict.fromkeys(keywords):
        by_fold.setdefault(keyword.casefold(), []).append(keyword)
    everywhere = by_fold.pop("", [])

    @F.arrow_udf("array<string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for folded in by_fold:
            automaton.add_word(folded, folded)
        automaton.make_automaton()

        def held(text: str) -> list[str]:
            folds = {folded for _, folded in automaton.iter(text.casefold())} if by_fold else ()
            return everywhere + [keyword for folded in folds for keyword in by_fold[folded]]

        for texts in batches:
            yield pa.array((None if t is None else held(t) for t in texts.to_pylist()), pa.list_(pa.string()))

    return find(text)


def chunk_words(text_col: str = "text", limit: int = 10000) -> Column:
    """Word chunks of a text, as an array of strings: each ends with the word that takes it past ``limit``.

    Words are what lies between single spaces, so some can be empty; spaces do
    not count.  A fold over the words' lengths finds how many words are in each
    chunk; the chunks are then slices of the word array.
    """
    words = F.split(F.col(text_col), " ")
    start = F.struct(
        F.array().cast("array<int>").alias("ends"), F.lit(0).alias("words"), F.lit(0).cast("bigint").alias("length")
    )

    def read(state: Column, word: Column) -> Column:
        place = state["words"] + 1
        length = state["length"] + F.char_length(word)
        full = length > limit
        return F.struct(
            F.when(full, F.array_append(state["ends"], place)).otherwise(state["ends"]).alias("ends"),
            place.alias("words"),
            F.when(full, F.lit(0).cast("bigint")).otherwise(length).alias("length"),
        )

    # An end at the last word would come twice if the last chunk is full.
    ends = F.array_distinct(F.array_append(F.aggregate(words, start, read, lambda s: s["ends"]), F.size(words)))
    return F.transform(
        ends,
        lambda end, i: F.array_join(
            F.slice(words, F.coalesce(F.get(ends, i - 1), F.lit(0)) + 1, end - F.coalesce(F.get(ends, i - 1), F.lit(0))), " "
        ),
    )
