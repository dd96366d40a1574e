"""Learnt operators on texts and labels made up here, judged on texts they have not seen; tokens and pages."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from netsift.llm import bpe, jobs, language, quality, toxicity, training_order, wrappers
from netsift.llm.labelled import labelled_sample

ODD = [None, "", " ", "!!!", "é", "word", "x" * 20_000]
SYLLABLES = {"north": "ka lo mi ne ru sta ven".split(), "south": "qui zo pá ché tlu gra wo".split()}


def _words(rng, n, kind="north"):
    return ["".join(rng.choice(SYLLABLES[kind]) for _ in range(rng.randint(1, 3))) for _ in range(n)]


def _labelled(spark, make, n=400):
    rng = random.Random(11)
    rows = [(i, make(rng, i % 2), i % 2) for i in range(n)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (9999, None)], "doc_id long, label int")
    return docs, labels, labelled_sample(docs.filter("doc_id < 300"), labels, "label", 300)


def _accuracy(docs, labels, score):
    seen = docs.filter("doc_id >= 300").join(labels, "doc_id").select("label", score.alias("score")).collect()
    return sum((r.score >= 0.5) == r.label for r in seen) / len(seen)


def test_quality_of_unseen_texts(spark):
    def make(rng, good):
        words = _words(rng, rng.randint(20, 200))
        return " ".join(words) + "." if good else " ".join(w + rng.choice("#$%") for w in words)

    docs, labels, sample = _labelled(spark, make)
    model = quality.train(sample, 0.5)
    assert _accuracy(docs, labels, quality.quality_score(model, F.col("text"))) > 0.97
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(quality.quality_score(model, F.col("text")).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())
    untaught = quality.train(sample.limit(0), 0.3)
    assert abs(spark.range(1).select(quality.quality_score(untaught, F.lit("a"))).first()[0] - 0.3) < 1e-9


def test_toxic_words_of_unseen_texts(spark):
    bad = ["grobnik", "zhlub", "fnarg"]  # insults made up for this test

    def make(rng, toxic):
        words = _words(rng, 60)
        for _ in range(toxic * 3):
            words[rng.randrange(60)] = rng.choice(bad)
        return ". ".join(" ".join(words[i : i + 9]) for i in range(0, 60, 9))

    docs, labels, sample = _labelled(spark, make)
    model = toxicity.train(sample, 0.5)
    assert _accuracy(docs, labels, toxicity.toxicity_score(model, F.col("text"))) > 0.97
    text = "Él kalo Zhlub, mi. Ne ru!"
    spans = spark.range(1).select(toxicity.toxic_spans(model, F.lit(text)).alias("s")).first().s
    assert [text[s.start : s.end] for s in spans] == ["Zhlub"]
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(toxicity.toxicity_score(model, F.col("text")).alias("s"))
    assert all(0 <= r.s < 0.5 for r in odd.collect())
    assert abs(toxicity.train(sample.limit(0), 0.3).base - -0.8472978603872037) < 1e-9


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(_words(rng, 30, kind)), kind) for i in range(200) for kind in [("north", "south")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900 + i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.languages(docs, language.train(docs.filter("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == kind and 0 <= found[i].score <= 1 for i, _, kind in rows)
    assert [found[900 + i].lang_pred for i in range(4)] == ["und"] * 4
    assert found[905].lang_pred != "und"
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.languages(docs, nothing).collect()} == {"und"}


def test_tokens_match_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.ByteBPE(open(path, encoding="utf-8").read())
    rng = random.Random(6)
    pieces = ["a", "th", "e", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "12", "½", "Ⅷ", "_", "--", "😀", "한", "<|endoftext|>", "'s"]
    texts = ["".join(rng.choice(pieces) * rng.choice((1, 1, 3)) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += [rng.choice(["ab", "-", "the", "=", "é", "한"]) * rng.randint(500, 9000) for _ in range(40)]  # longer than a window
    texts += ["".join(rng.choice(["th", "er", "in", "zz", "q"]) for _ in range(4000)) for _ in range(10)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text[:80]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    rows = {r.doc_id: r for r in bpe.with_tokens(docs, path).collect()}
    assert [rows[i].decoded for i in range(len(ODD))] == [t or "" for t in ODD] and rows[0].ids == []


def test_training_shards_hold_the_token_ids(spark, tmp_path):
    path = jobs.tokenizer_path()
    own = bpe.ByteBPE(open(path, encoding="utf-8").read())
    texts = ["", None, "a short text", "the words of a longer text " * 700]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    width = 2048 * own.sequence_type.itemsize
    read = training_order.sequences_from(jobs.training_shards(spark, str(tmp_path)), 0, width).collect()
    for i, text in enumerate(texts):
        found = sorted([x for x in np.frombuffer(r.tokens, own.sequence_type).tolist() if x != own.padding] for r in read if r.doc_id == i)
        ids = [*own.encode(text or ""), own.end]
        assert found == sorted(ids[at : at + 2048] for at in range(0, len(ids), 2048))


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body class="page">
<nav><ul><li><a href="/">Home</a><li>More</ul></nav><div class="ad">Buy {0}</div><!-- <p>hidden</p> -->
<{1}><h1>Head &amp; {0}</h1><p>One <b>bold</b>
 word&nbsp;{0}<br><p>Two {0}<aside>see also</aside><form>Subscribe</form></{1}>
<p>Same on all pages</p><div id="comments"><p>First! {0}</p></div><footer>&copy; us</footer>"""


@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_by_host_wrapper(spark, element):
    rows = [(i, f"https://a.example/{i}", PAGE.format(f"n{i}", element)) for i in range(12)]
    rows += [(20, "https://b.example/", None), (21, None, ""), (22, "x", "just text &lt;"), (23, "https://b.example/1", "<p>open <b>end")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r.text for r in wrappers.main_texts(pages).collect()}
    assert [got[i] for i in range(12)] == [f"Head & n{i}\nOne bold word n{i}\nTwo n{i}" for i in range(12)]
    assert [got[i] for i in range(20, 24)] == ["", "", "just text <", "open end"]
    assert wrappers.main_texts(pages.limit(0)).count() == 0


def test_copies_and_shared_passages_keep_their_text(spark):
    page = "<div><h1>Head {0}</h1><p>A long first paragraph {0}<p>A second paragraph {0}<p>{1}</div><p>Follow us for more</p>"
    copies = [(i, f"https://copies.example/{i}", page.format("of one article", f"Read {i} times")) for i in range(6)]
    articles = [(10 + i, f"https://a.example/{i}", page.format(i, "A quoted law" if i < 4 else f"End {i}")) for i in range(12)]
    pages = spark.createDataFrame(copies + articles, "page_id long, url string, html string")
    got = {r.page_id: r.text.split("\n") for r in wrappers.main_texts(pages).collect()}
    assert all(got[i][:3] == ["Head of one article", "A long first paragraph of one article", "A second paragraph of one article"] for i in range(6))
    for i in range(12):
        assert got[10 + i] == [f"Head {i}", f"A long first paragraph {i}", f"A second paragraph {i}", "A quoted law" if i < 4 else f"End {i}"]


def test_template_lines_inside_the_article_are_left_out(spark):
    page = "<article><h1>Head {0}</h1><div class=x1>Read more stories in our app</div><p>A paragraph {0}<p>{1}</article>"
    rows = [(i, f"https://a.example/{i}", page.format(i, "A quoted law" if i < 4 else f"End {i}")) for i in range(30)]
    rows += [(100 + i, f"https://copies.example/{i}", page.format(0, "End")) for i in range(5)]
    got = {r.page_id: r.text for r in wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Head {i}\nA paragraph {i}\n" + ("A quoted law" if i < 4 else f"End {i}") for i in range(30))
    assert all("A paragraph 0\nEnd" in got[100 + i] for i in range(5))


def test_headings_names_and_quotes_inside_the_article_keep_their_text(spark):
    page = """<article><h1>Soup {0}</h1><h2>Ingredients</h2><ul><li>Leek {0}<li>Salt {0}</ul><h2>Method</h2>
<p data-x=don't>Cut it's skin {0}</p><p class="share-price">Price {0}</p><div class="comment-list">Nice {0}</div><h2>Ratings</h2></article>"""
    rows = [(i, f"https://a.example/{i}", page.format(f"n{i}")) for i in range(6)]
    got = {r.page_id: r.text for r in wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Soup n{0}\nIngredients\nLeek n{0}\nSalt n{0}\nMethod\nCut it's skin n{0}\nPrice n{0}".format(i) for i in range(6)}


def test_the_wrapper_tells_fixed_text_from_slots():
    pages = [f"<div class=x1><p>Read our paper</div><div class=x2><p>Story {i}</div><p>Page {i % 2}" for i in range(5)]
    wrapper = json.dumps(wrappers.infer(pages))
    assert wrappers.main_text(pages[3], wrapper) == "Story 3\nPage 1"
    assert wrappers.main_text(pages[3], "[]") == "Read our paper\nStory 3\nPage 1"
    copies = json.dumps(wrappers.infer(pages[:1] * 5))
    assert wrappers.main_text(pages[0], copies) == "Read our paper\nStory 0\nPage 0"


def test_every_known_word_is_found():
    keys = np.unique(np.concatenate([[0], np.random.default_rng(1).integers(1, 2**63, 60_000)]).astype(np.uint64))
    model = toxicity.TaggingModel(keys, *(np.zeros(len(keys)) for _ in range(4)))
    assert (model.ids(keys) == np.arange(len(keys))).all()
    assert (model.ids(keys[1:] + np.uint64(1)) == 0).all()


def test_languages_are_learnt_from_all_of_a_text(spark):
    rng = random.Random(3)
    header = "general notice " * 40  # made-up header that all texts share
    syllables = {"a": "kalomi", "b": "xuzewy"}
    text = lambda lang: header + " ".join("".join(rng.choices(syllables[lang], k=5)) for _ in range(400))
    rows = [(i, text("ab"[i % 2]), "ab"[i % 2]) for i in range(60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    plain = spark.createDataFrame([(i, text("ab"[i % 2])[len(header) :]) for i in range(20)], "doc_id long, text string")
    assert {(r.doc_id % 2, r.lang_pred) for r in language.languages(plain, model).collect()} == {(0, "a"), (1, "b")}
