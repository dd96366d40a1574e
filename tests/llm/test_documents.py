"""Document operators against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from netsift.llm import decontaminate, fingerprint, jaccard_join, near_duplicates, pii, training_order

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti", "va") for b in ("ba", "de", "fi", "go", "", "n")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _texts():
    """Made-up documents: near and exact copies, very short, long, null, empty and blank ones."""
    rng = random.Random(7)
    texts = [None, "", " \n\t", "one", "One", "two words", "a b c d", "A b\tc  d", " ", "Straße über"]
    for _ in range(12):
        words = _text(rng, rng.choice((6, 40, 90))).split()
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS).upper()
            texts.append(" ".join(copy))
    return texts + [_text(rng, 30_000)]


def _frame(spark, texts):
    """Documents with the columns of a stored table and one whose name an operator uses itself."""
    rows = [(3 * i + 1, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, score int")


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(texts, percent):
    """``{doc_id: (set size, least linked id)}`` by comparing all pairs."""
    sets = {3 * i + 1: _shingles(t) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                if old != new:
                    group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_groups_match_all_pairs(spark):
    texts = _texts()
    docs, expected = _frame(spark, texts), _groups(texts, 80)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_document_groups(docs).collect()}
    assert got == expected
    kept = jaccard_join.one_of_each_group(docs.unionByName(docs))
    firsts = {group for _, group in expected.values()}
    assert len(firsts) < len(expected) - 15
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(firsts)


def _sharing_a_passage(n):
    """Made-up texts that share most of a passage, some of them similar enough to link."""
    rng = random.Random(5)
    passage, texts = _text(rng, 95).split(), []
    for _ in range(n):
        words = passage[: rng.randrange(80, 96)]
        for _ in range(rng.choice((1, 2, 3, 4, 6))):
            words[rng.randrange(len(words))] = f"own{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    return texts


def test_similar_groups_of_texts_that_share_a_passage(spark):
    texts = _sharing_a_passage(220)
    expected = _groups(texts, 80)
    got = jaccard_join.similar_document_groups(_frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert 20 < len({group for _, group in expected.values()}) < 200


@pytest.mark.parametrize("crowded", [near_duplicates.CROWDED, 50])
def test_near_duplicates_match_all_pairs(spark, crowded, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    texts = _texts() + _sharing_a_passage(120)
    found = near_duplicates.near_duplicates(_frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(_frame(spark, [])).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    errors = []
    for n in (1, 3, 40, 900):
        for share in (0.5, 0.85, 1.0):
            pool = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
            both = round(n * share)
            a, b = pool[:n], np.concatenate([pool[:both], pool[n : 2 * n - both]])
            x, y = near_duplicates.sketches([a, b])
            assert near_duplicates._EMPTY not in x
            errors.append(abs((x == y).mean() - both / (2 * n - both)))
    assert max(errors) < 0.15 and np.mean(errors) < 0.05


def test_rows_with_null_or_shared_ids_stay_unless_similar(spark):
    rng = random.Random(11)
    a, b, c, d = (_text(rng, 40) for _ in range(4))
    near = a + " more"
    rows = [(None, a), (None, b), (None, near), (5, c), (5, d), (7, c.upper()), (None, None), (8, " ")]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = [(r.doc_id, r.text) for r in kept]
    assert len(left) == 6 and {(None, b), (5, c), (5, d), (None, None), (8, " ")} < set(left)
    assert ((None, a) in left) != ((None, near) in left)


def test_similar_groups_of_an_empty_table(spark):
    assert jaccard_join.similar_document_groups(_frame(spark, [])).count() == 0


def test_fingerprints_of_edited_texts(spark):
    texts = _texts()
    rows = {r.doc_id: r for r in fingerprint.edited_pairs(_frame(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        following = plain[i - 1]  # the next by falling id; after the last comes the first
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = rows[3 * i + 1]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        a, b = _shingles(text), _shingles(edited)
        if len(a | b) > 30:
            assert abs(row.near_edited - len(a & b) / len(a | b)) < 0.3
        if text == following:
            assert row.near_next == 1
    assert fingerprint.edited_pairs(_frame(spark, [])).count() == 0
    one = fingerprint.edited_pairs(_frame(spark, ["alone in the table"])).first()
    assert one.near_next == 1 and one.fingerprint


def test_benchmark_items_are_found_when_edited(spark):
    rng = random.Random(3)
    items = [_text(rng, n) for n in (14, 25, 40, 60)] + [None, "", "..."]
    clean = [_text(rng, 80) for _ in range(30)]
    typo = lambda t: " ".join(w + "x" if i % 12 == 5 else w for i, w in enumerate(t.split()))
    texts = clean + [f"{clean[0]} {x} {clean[1]}" for x in items[:4]] + [f"Ünd {typo(x).upper()}\n." for x in items[:4]] + [None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = _frame(spark, texts)
    got = {(r.doc_id // 3, r.item_id): r.similarity for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    assert set(got) == {(30 + i, i) for i in range(4)} | {(34 + i, i) for i in range(4)}
    assert all(got[30 + i, i] == 1 and 0.8 <= got[34 + i, i] < 1 for i in range(4))
    kept = decontaminate.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 32
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_items_are_found_up_to_the_most_edits():
    """Made-up items with a fifth of their characters changed, dropped or added at random places."""
    rng = random.Random(8)
    items = [_text(rng, rng.randint(20, 90)) for _ in range(200)]
    texts = []
    for item in items:
        chars = list(decontaminate.plain(item))
        for i in rng.sample(range(len(chars)), int(decontaminate.EDITED * len(chars))):
            chars[i] = rng.choice(["", chars[i] + "q", "q", "w", "z"])
        texts.append(f"{_text(rng, 30)} {''.join(chars)} {_text(rng, 30)}")
    found = {(row, i) for row, i, *_ in decontaminate.Items(list(range(200)), items).matches(pa.array(texts))}
    assert sum((i, i) in found for i in range(200)) >= 194


def test_closest_is_the_least_edit_distance():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        return min(row)

    rng = random.Random(1)
    for _ in range(500):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 15))
        assert decontaminate.closest(item, text)[0] == slow(item, text)


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000])
def test_slots_are_a_permutation(count):
    import numpy as np

    slots = training_order.slots(np.arange(count), count, key=5)
    assert sorted(slots) == list(range(count))


def test_training_shards_hold_every_byte_once(spark):
    texts = ["", None, "é" * 40, "abc", "abc"] + [f"text {i} " * (i % 9) for i in range(60)]
    docs = _frame(spark, texts)
    shards = training_order.training_shards(training_order.byte_sequences(docs, 16), key=9, per_shard=10).cache()
    rows = sorted(shards.collect(), key=lambda r: r.shard)
    assert all(len(r.content) == 16 * r.n_sequences == 16 * len(r.doc_ids) and r.first_slot == 10 * r.shard for r in rows)
    assert [r.n_sequences for r in rows[:-1]] == [10] * (len(rows) - 1)
    want = sorted(
        (3 * i + 1, data[at : at + 16].ljust(16, b"\xfe"))
        for i, t in enumerate(texts) for data in [(t or "").encode() + b"\xff"] for at in range(0, len(data), 16)
    )
    read = training_order.sequences_from(shards, 0, 16).collect()
    assert sorted((r.doc_id, bytes(r.tokens)) for r in read) == want
    assert sorted(r.slot for r in training_order.sequences_from(shards, 25, 16).collect()) == list(range(25, len(want)))
    assert training_order.training_shards(training_order.byte_sequences(docs.limit(0), 16), key=9).count() == 0


# Made up for this test: no address, number or key here belongs to anyone.
PERSONAL = [
    None, "", "no data", "mail a.b@c.example.org, x@y, @z.w a@b.c@d.e", "@a.b@c.d", "1.2.3.4.5.6.7.8 and 256.1.1.1, 01.002.3.4",
    "4111 1111 1111 1111 or 4111-1111-1111-1112", "+49 (30) 1234-567. +1 2 3", "é 😀 ip 10.0.0.1", "9" * 5000, "a" * 5000 + "@b.cd",
]


def test_formatted_entities_match_plain_patterns():
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    rng = random.Random(2)
    pieces = ["a", "b.c", "@", ".", "1", "25", "255", "300", "+", " ", "-", "(", "4111111111111111", "x@y.z", "é"]
    texts = [t for t in PERSONAL if t] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    for text in texts:
        want = [(k, *m.span()) for k, (rule, holds) in rules.items() for m in re.finditer(rule, text) if holds(m[0])]
        assert pii.formatted(text) == want, text


def test_contexts_of_long_keys_reveal_short_ones(spark):
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20)]
    texts = [f'so api_key = "{k}" it is' for k in keys] + ['api_key = "ab12cd34ef"', "version: 20240102a", "version: 12345678"] * 2 + PERSONAL
    docs = _frame(spark, texts)
    contexts = pii.trusted_contexts(docs)
    assert contexts == ["api_key="]
    rows = docs.select("doc_id", pii.spans(F.col("text"), contexts).alias("s"), pii.masked(F.col("text"), contexts).alias("m")).collect()
    by_id = {r.doc_id // 3: r for r in rows}
    assert [(s.kind, s.start, s.end) for s in by_id[20].s] == [("identifier", 11, 21)]
    assert by_id[20].m == 'api_key = "<identifier>"' and by_id[21].m == texts[21]
    assert by_id[26].m is None and by_id[26].s == []
    assert pii.trusted_contexts(docs.limit(0)) == []


def test_rare_contexts_stay_trusted_among_millions_of_others(spark):
    # The keys are made up for this test.
    keys = [f'api_key = "{hashlib.md5(str(i).encode()).hexdigest()}"' for i in range(pii.VALUES)]
    others = spark.range(0, 60, 1, 8).select(F.expr("repeat('id: 12345678 ', 100000)").alias("text"))
    docs = others.unionByName(spark.createDataFrame([(k,) for k in keys], "text string"))
    assert pii.trusted_contexts(docs) == ["api_key="]


def test_leaks_with_null_or_shared_ids(spark):
    rng = random.Random(8)
    item, clean, other = (_text(rng, 30) for _ in range(3))
    rows = [(None, f"{clean} {item} {other}"), (None, clean), (4, item), (4, other), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.without_benchmark(docs, benchmark).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, clean), (4, other), (5, None), (6, "")}


def test_holders_of_a_common_shingle_stay_one_row_each(spark):
    rows = spark.range(100).selectExpr("id as set_id", "140 + id % 5 as n", "0 as rank", "0 as before", "1 as k", "1000 as holders")
    assert jaccard_join._by_size(rows, 85).count() == 100


def test_texts_without_benchmark_cross_no_shuffle(spark):
    plain = spark.newSession()
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plain.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs = plain.createDataFrame([(1, "one two three four five six"), (2, "seven")], "doc_id long, text string")
    benchmark = plain.createDataFrame([(1, "two three four five")], "item_id long, text string")
    kept = decontaminate.without_benchmark(docs, benchmark)
    assert [r.doc_id for r in kept.collect()] == [2]
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert int(plain.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 512
