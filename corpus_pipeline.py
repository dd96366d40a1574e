"""Clean a corpus in stages: each takes the documents that the one before kept.

``STAGES`` lists ``(name, function)``; a function takes the session, the
documents and the folder of stored tables.  ``run`` applies them in order and
writes each stage's result, so that a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm import bpe, decontaminate, jaccard_join, jobs, pii, quality
from netsift.session import materialize

# Documents scored below this are rejected.
LEAST_QUALITY = 0.5


def reject_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model accepts; one without text has nothing to keep."""
    score = quality.quality_score(jobs.quality_model(spark, root), F.col("text"))
    return docs.filter((F.coalesce("text", F.lit("")) != "") & (score >= LEAST_QUALITY))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by a word-shingle similarity of 0.8 or more."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item, not even an edited one."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    text = pii.masked(F.col("text"), pii.trusted_contexts(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: the token ids to train on."""
    tokens = bpe.with_tokens(docs, jobs.tokenizer_path())
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", reject_low_quality),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
