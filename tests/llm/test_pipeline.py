"""The corpus pipeline from made-up documents to token ids."""

import random

import corpus_pipeline
from netsift.llm import bpe, jobs

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ba", "de", "fi", "go", "n", "")]


def _text(rng, n=60):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_each_stage_takes_effect(spark, workdir):
    rng = random.Random(2)
    good = [_text(rng) for _ in range(120)]
    junk = [" ".join(rng.choice("#$%&@") * 3 + w for w in _text(rng).split()) for _ in range(120)]
    item = _text(rng, 25)
    special = {
        1000: good[0],  # a copy
        1001: good[1][:-1] + " more.",  # a near copy
        1002: f"{_text(rng)} {item} {_text(rng)}",  # holds a benchmark item
        1003: f"{_text(rng)} Write to anna@mail.example today.",  # an address made up for the test
        1004: None,
        1005: "",
    }
    texts = dict(enumerate(good + junk)) | special
    docs = spark.createDataFrame([(i, t, "x", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 120), 0) for i in range(240)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert set(rows) == {*range(120), 1003}
    own = bpe.ByteBPE(open(jobs.tokenizer_path(), encoding="utf-8").read())
    assert all(own.decode(rows[i].ids) == good[i] and rows[i].n_tokens == len(rows[i].ids) for i in range(120))
    masked = own.decode(rows[1003].ids)
    assert "anna@mail.example" not in masked and masked.endswith("today.")
