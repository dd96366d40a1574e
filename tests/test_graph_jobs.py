"""Graph jobs against brute-force answers on small graphs and the stored friend lists."""

import random
from collections import defaultdict

import pytest

from netsift.operators import graph as gr


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in vertices:
        members[find(v)].append(v)
    return {v: (min(ms), len(ms)) for ms in members.values() for v in ms}


def test_components_match_union_find_on_random_graphs(spark):
    rng = random.Random(7)
    rows, all_verts, want = [], [], {}
    for g in range(4):
        n = rng.randint(5, 40)
        # made-up graphs: a long path (deep component), sparse random edges, one isolated vertex
        edges = {(i, i + 1) for i in range(0, n // 2)}
        edges |= {tuple(sorted(rng.sample(range(n), 2))) for _ in range(n // 3)}
        vertices = list(range(n + 1))
        rows += [(g, a, b) for a, b in edges]
        for v, comp in _union_find(vertices, edges).items():
            want[(g, v)] = comp
        all_verts += [(g, v) for v in vertices]
    pairs = spark.createDataFrame(rows, "g int, a long, b long")
    vdf = spark.createDataFrame(all_verts, "g int, vertex long")
    got = gr.components_with_sizes(vdf, pairs, group=["g"]).collect()
    assert {(r.g, r.vertex): (r.component, r.size) for r in got} == want


def test_simple_cycles_small_example(spark):
    edges = spark.createDataFrame([(0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 2, 4), (0, 3, 4)], "ego long, a long, b long")
    got = {tuple(r.cycle) for r in gr.simple_cycles(edges, 4, group=["ego"]).collect()}
    assert len(got) == 11
    assert (1, 2) in got and (1, 2, 3) in got and (1, 3, 2) in got and (1, 2, 4, 3) in got
    assert all(c[0] == min(c) for c in got)


def _brute_cycles(adj, max_len):
    out = set()

    def walk(path):
        last = path[-1]
        for nxt in adj[last]:
            if nxt == path[0] and len(path) >= 2:
                out.add(tuple(path))
            elif nxt > path[0] and nxt not in path and len(path) < max_len:
                walk(path + [nxt])

    for s in adj:
        walk([s])
    return out


@pytest.mark.parametrize("max_len", [2, 3, 4, 5, 6])
def test_simple_cycles_match_brute_force_on_random_graph(spark, max_len):
    rng = random.Random(3)
    pairs = {tuple(sorted(rng.sample(range(9), 2))) for _ in range(16)}
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    df = spark.createDataFrame([(1, a, b) for a, b in pairs], "ego long, a long, b long")
    got = [tuple(r.cycle) for r in gr.simple_cycles(df, max_len, group=["ego"]).collect()]
    assert sorted(got) == sorted(_brute_cycles(adj, max_len))


def _classify(user_ref, response):
    import json
    import re

    ref = user_ref.strip()
    uid = int(ref) if re.fullmatch(r"-?[0-9]+", ref) else None
    if uid is None or not -(2 ** 63) <= uid < 2 ** 63:
        return None, "bad_id", None, None
    try:
        obj = json.loads(response)
    except ValueError:
        return uid, "bad_json", None, None
    if isinstance(obj, dict) and isinstance(obj.get("error"), dict):
        return uid, "api_error", obj["error"].get("error_code"), None
    body = obj.get("response") if isinstance(obj, dict) else None
    items = body.get("items") if isinstance(body, dict) else None
    if not isinstance(items, list):
        return uid, "no_items", None, None
    return uid, None, None, len(items)


def test_triangles_and_squares_meet_without_a_join(spark, capsys):
    edges = spark.createDataFrame([(0, a, b) for a in range(6) for b in range(a + 1, 6)], "ego long, a long, b long")
    cycles = gr.simple_cycles(edges, 4, group=["ego"])
    assert cycles.count() == 15 + 2 * 20 + 2 * 45
    cycles.explain()
    assert "Join" not in capsys.readouterr().out


def test_rank_steps_broadcast_nothing(spark, capsys):
    shares = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5)], "src long, dst long, share double")
    step = gr._handed_on(shares, spark.createDataFrame([(1, 4.0)], "vertex long, gain double"))
    assert sorted(map(tuple, step.collect())) == [(2, 2.0), (3, 2.0)]
    step.explain()
    assert "Broadcast" not in capsys.readouterr().out
