"""Text chunking and clustering jobs against direct statements of their rules."""

import math

import numpy as np
import pyarrow.parquet as pq

from netsift.operators import cluster
from netsift.plans import terms
from netsift.sources.tables import table_path


def test_chunk_words_examples(spark):
    from netsift.operators.text import chunk_words

    # made-up texts: empty, double spaces, long words, a last chunk that is just full
    texts = ["", "a  b", "x" * 12 + " y", "aaaaaa bbbbbb", "aaaaaa bbbb c", "aaaaaa bbbbbb "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.c for r in df.select("i", chunk_words("text", 10).alias("c")).collect()}
    assert [got[i] for i in range(len(texts))] == [
        [""], ["a  b"], ["x" * 12, "y"], ["aaaaaa bbbbbb"], ["aaaaaa bbbb c"], ["aaaaaa bbbbbb", ""],
    ]


def _ward(vectors, k):
    clusters = {g: [g] for g in vectors}
    while len(clusters) > k:
        best = None
        for a in sorted(clusters):
            for b in sorted(clusters):
                if a >= b:
                    continue
                ca = np.mean([vectors[g] for g in clusters[a]], axis=0)
                cb = np.mean([vectors[g] for g in clusters[b]], axis=0)
                na, nb = len(clusters[a]), len(clusters[b])
                cost = na * nb / (na + nb) * float(np.sum((ca - cb) ** 2))
                key = (cost, a, b)
                if best is None or key < best:
                    best = key
        _, a, b = best
        clusters[a] += clusters.pop(b)
    return sorted(sorted(m) for m in clusters.values())


def test_ward_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {f"g{i:02d}": rng.random(6) for i in range(10)}
    rows = [(g, f"t{j}", float(v[j])) for g, v in vectors.items() for j in range(6)]
    profile = spark.createDataFrame(rows, "grp string, term string, freq double")
    got = cluster.ward(profile, 3).collect()
    members = {}
    for r in got:
        members.setdefault(r.cluster, []).append(r.grp)
    assert sorted(sorted(m) for m in members.values()) == _ward(vectors, 3)
    least = {c: min(m) for c, m in members.items()}
    assert sorted(least, key=least.get) == list(range(len(least)))


def test_kmeans_is_a_fixed_point(spark, sf_mid):
    matrix = terms.frequency_matrix(spark, sf_mid).collect()
    labels = {r.grp: r.cluster for r in terms.kmeans_term_profiles(spark, sf_mid).collect()}
    vecs = {r.grp: np.array(r.freqs) for r in matrix}
    assert set(labels) == set(vecs)
    k = min(4, len({tuple(v) for v in vecs.values()}))
    assert sorted(set(labels.values())) == list(range(k))
    means = {c: np.mean([vecs[g] for g in vecs if labels[g] == c], axis=0) for c in set(labels.values())}
    for g, v in vecs.items():
        own = float(np.sum((v - means[labels[g]]) ** 2))
        assert all(own <= float(np.sum((v - m) ** 2)) + 1e-12 for m in means.values())
    assert not math.isnan(sum(float(np.sum(m)) for m in means.values()))


def test_term_page_counts_complete_grid(spark, sf_small):
    from collections import Counter

    from netsift.operators import text as tx
    from netsift.sources.tables import read_table

    results = pq.read_table(table_path(sf_small, "search_results")).to_pylist()
    matches = {(r.url, r.term) for r in terms.dictionary_match(spark, sf_small).collect()}
    dictionary = {r.term for r in tx.clean_terms(read_table(spark, sf_small, "terms")).collect()}
    totals = Counter(r["grp"] for r in results)
    want = {}
    for grp, total in totals.items():
        for term in dictionary:
            n = sum(1 for r in results if r["grp"] == grp and (r["url"], term) in matches)
            want[(grp, term)] = (n, total)
    got = {(r.grp, r.term): (r.n, r.total) for r in terms.term_page_counts(spark, sf_small).collect()}
    assert got == want


def test_spectral_clusters_are_the_parts_of_the_neighbour_graph(spark):
    places = {"a": 0.0, "b": 0.1, "c": 0.2, "x": 5.0, "y": 5.1, "z": 5.2}
    profile = spark.createDataFrame([(g, "t", v) for g, v in places.items()], "grp string, term string, freq double")
    assert {r.grp: r.cluster for r in cluster.spectral(profile, k=2).collect()} == dict(a=0, b=0, c=0, x=1, y=1, z=1)
    assert cluster.spectral(profile.filter("grp = 'a'"), k=2).collect() == [("a", 0)]
    assert cluster.spectral(profile.filter("false"), k=2).collect() == []
