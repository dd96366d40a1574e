"""The jobs over stored ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm import bpe, decontaminate, fingerprint, jaccard_join, language, near_duplicates, pii, quality, toxicity, training_order, wrappers
from netsift.llm.labelled import held_out, labelled_sample


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of similar documents of every document, by shared word 5-shingles."""
    return jaccard_join.similar_document_groups(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and which document of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def _share(labels: DataFrame, label: str) -> float:
    """Share of label 1; a half if there are no labels."""
    return labels.agg(F.coalesce(F.avg(F.col(label).cast("double")), F.lit(0.5))).first()[0]


def quality_model(spark: SparkSession, root: str) -> quality.AdditiveModel:
    """The additive model of ``labels.quality``, learnt without fold 2 of 4."""
    labels = _table(spark, root, "labels").filter(~held_out(F.col("doc_id"), 4, 2))
    sample = labelled_sample(_table(spark, root, "documents"), labels, "quality", quality.TRAINING_TEXTS)
    return quality.train(sample, _share(labels, "quality"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from 0.7."""
    score = quality.quality_score(quality_model(spark, root), F.col("text"))
    docs = _table(spark, root, "documents").select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), score.alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from 0.5.  Learnt without fold 0 of 5."""
    labels = _table(spark, root, "labels").filter(~held_out(F.col("doc_id"), 5, 0))
    docs = _table(spark, root, "documents")
    model = toxicity.train(labelled_sample(docs, labels, "toxic", toxicity.TRAINING_TEXTS), _share(labels, "toxic"))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from those outside fold 2 of 4."""
    docs = _table(spark, root, "documents")
    found = language.languages(docs, language.train(docs.filter(~held_out(F.col("doc_id"), 4, 2))))
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint.edited_pairs(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or edited."""
    return decontaminate.benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents as sequences of 2,048 token ids, in shards of a keyed training order."""
    sequences = bpe.token_sequences(_table(spark, root, "documents"), tokenizer_path(), 2048)
    return training_order.training_shards(sequences, key=20240601)


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    tokens = bpe.with_tokens(_table(spark, root, "documents"), tokenizer_path())
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the formatted spans, and all spans."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", pii.spans(F.col("text"), pii.trusted_contexts(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind != "identifier")
    counts = [count(kind) for kind in pii.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page, by the wrapper of its host."""
    texts = wrappers.main_texts(_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
