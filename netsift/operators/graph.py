"""Graph jobs on edge tables: components, BFS forests, cycles, ego networks.

Graphs are ``edges(src, dst)`` / ``edges(a, b)`` DataFrames, optionally with
grouping columns so that many graphs (one per ego, one per retention level,
one per language) are processed by the same jobs at once.

Connected components use the large-star / small-star rounds of Kiveris et
al. (2014): each round is a ``groupBy`` (partial ``min``) and a join, the
number of rounds grows with the logarithm of the graph size rather than its
diameter, and every round is checkpointed to the shared checkpoint folder so
lineage stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.session import ensure_checkpoint_dir, materialize

# Paths of two steps that one task of the cycle search pairs up.
STEPS_PER_TASK = 1 << 20


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst", group=()) -> DataFrame:
    """One row ``(a, b)`` with ``a < b`` per unordered pair; self-loops dropped."""
    g = list(group)
    return (
        edges.filter(F.col(src) != F.col(dst))
        .select(*g, F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .distinct()
    )


def symmetrize(pairs: DataFrame, group=()) -> DataFrame:
    """Both directions ``(src, dst)`` of every undirected pair ``(a, b)``."""
    g = list(group)
    fwd = pairs.select(*g, F.col("a").alias("src"), F.col("b").alias("dst"))
    back = pairs.select(*g, F.col("b").alias("src"), F.col("a").alias("dst"))
    return fwd.unionByName(back).distinct()


def _large_star(e: DataFrame, g: list[str]) -> DataFrame:
    both = e.select(*g, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(*g, F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy(*g, "u").agg(F.min("v").alias("mv"))
    m = m.select(*g, "u", F.least("u", "mv").alias("m"))
    return (
        both.join(m, [*g, "u"])
        .filter(F.col("v") > F.col("u"))
        .select(*g, F.col("v").alias("a"), F.col("m").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .select(*g, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame, g: list[str]) -> DataFrame:
    # every pair (a, b) has a < b: key on the larger end
    oriented = e.select(*g, F.col("b").alias("u"), F.col("a").alias("v"))
    m = oriented.groupBy(*g, "u").agg(F.min("v").alias("m"))
    pairs = oriented.join(m, [*g, "u"])
    out = pairs.select(*g, F.col("v").alias("x"), "m").unionByName(
        m.select(*g, F.col("u").alias("x"), "m")
    )
    return (
        out.filter(F.col("x") != F.col("m"))
        .select(*g, F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b"))
        .distinct()
    )


def _handed_on(shares: DataFrame, received: DataFrame) -> DataFrame:
    """``(vertex, gain)`` after one step.  Both sides are shuffled: a broadcast in every step would add up on the driver."""
    return (
        shares.join(received.withColumnRenamed("vertex", "src").hint("merge"), "src")
        .groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("gain") * F.col("share")).alias("gain"))
    )


def link_rank(vertices: DataFrame, arcs: DataFrame, damping: float = 0.85, tolerance: float = 5e-6, steps: int = 4) -> DataFrame:
    """``(vertex, rank)``: PageRank over distinct ``arcs(src, dst)`` without self-loops.

    A vertex without arcs gives its rank to all vertices alike.  Every vertex
    begins with one unit and hands on a damped share of what it last received;
    its rank is its part of all that was received, so the units of vertices
    without arcs need no step of their own.  ``steps`` steps run in each job.
    Jobs go on until no vertex gains more than ``tolerance`` of its total.
    """
    out = arcs.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    shares = materialize(arcs.join(out, "src").select("src", "dst", (F.lit(damping) / F.col("n")).alias("share")), "rank-shares")
    nothing = F.lit(0.0).alias("last")
    state = materialize(vertices.select("vertex", F.lit(1.0).alias("total"), F.lit(1.0).alias("last")), "rank-state")
    while (state.agg(F.max(F.col("last") / F.col("total"))).first()[0] or 0.0) > tolerance:
        gained = state.select("vertex", "total", nothing)
        received = state.filter(F.col("last") > 0).select("vertex", F.col("last").alias("gain"))
        for step in range(1, steps + 1):
            received = _handed_on(shares, received)
            last = F.col("gain").alias("last") if step == steps else nothing
            gained = gained.unionByName(received.select("vertex", F.col("gain").alias("total"), last))
        state = materialize(gained.groupBy("vertex").agg(F.sum("total").alias("total"), F.sum("last").alias("last")), "rank-state")
    whole = state.agg(F.sum("total")).first()[0]
    return state.select("vertex", (F.col("total") / F.lit(whole)).alias("rank"))


def _digest(edges: DataFrame) -> tuple:
    """Number of distinct rows and the sum of their 64-bit hashes: equal for equal edge sets."""
    hashed = F.xxhash64(*edges.columns).cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed), F.bit_xor(F.xxhash64(F.lit(1), *edges.columns))).first())


def component_labels(pairs: DataFrame, group=()) -> DataFrame:
    """``(group..., vertex, component)`` for every vertex that has an edge.

    ``pairs(group..., a, b)`` with ``a < b``.  The component is the least
    vertex of the component.  Rounds of large-star then small-star repeat
    until the edge set stops changing; it then forms stars around the least
    vertex of each component.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    g = list(group)
    e = materialize(pairs.select(*g, "a", "b").distinct(), "edges")
    before = _digest(e)
    while True:
        e = materialize(_small_star(materialize(_large_star(e, g), "large-star"), g), "small-star")
        now = _digest(e)
        if now == before:
            break
        before = now
    stars = e.select(*g, F.col("b").alias("vertex"), F.col("a").alias("component")).unionByName(
        e.select(*g, F.col("a").alias("vertex"), F.col("a").alias("component"))
    )
    return stars.groupBy(*g, "vertex").agg(F.min("component").alias("component"))


def components_with_sizes(vertices: DataFrame, pairs: DataFrame, group=()) -> DataFrame:
    """``(group..., vertex, component, size)`` over all vertices, isolated ones included."""
    g = list(group)
    labels = component_labels(pairs, g)
    verts = vertices.select(*g, "vertex").distinct()
    labelled = verts.join(labels, [*g, "vertex"], "left").select(
        *g, "vertex", F.coalesce("component", "vertex").alias("component")
    )
    sizes = labelled.groupBy(*g, "component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, [*g, "component"]).select(*g, "vertex", "component", "size")


# --- BFS forest and cycle basis -----------------------------------------------------------

def bfs_forest(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(vertex, root, level, parent, path)``: breadth-first forest from component minima.

    A vertex's parent is its least-id neighbour on the previous level;
    ``path`` lists the vertices from the root down to it.  One join per
    level, each level checkpointed.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    comps = components_with_sizes(vertices, pairs)
    adj = symmetrize(pairs).checkpoint()
    roots = comps.filter(F.col("vertex") == F.col("component")).select(
        "vertex", F.col("component").alias("root"), F.lit(0).alias("level"),
        F.lit(None).cast(vertices.schema["vertex"].dataType).alias("parent"),
        F.array("vertex").alias("path"),
    )
    forest = above = frontier = materialize(roots, "bfs-forest")
    for level in itertools.count(1):
        # Neighbours of one level lie on it, on the one above it or on the next.
        near = above.select("vertex").unionByName(frontier.select("vertex"))
        cand = (
            frontier.select(F.col("vertex").alias("src"), "root", "path")
            .join(adj, "src")
            .join(near.withColumnRenamed("vertex", "dst"), "dst", "left_anti")
        )
        nxt = cand.groupBy("dst").agg(F.min_by(F.struct("src", "root", "path"), F.col("src")).alias("p"))
        above, frontier = frontier, nxt.select(
            F.col("dst").alias("vertex"), "p.root", F.lit(level).alias("level"),
            F.col("p.src").alias("parent"), F.concat("p.path", F.array("dst")).alias("path"),
        )
        frontier = materialize(frontier, "bfs-frontier")
        if frontier.isEmpty():
            break
        forest = forest.unionByName(frontier)
        if level % 32 == 0:  # keeps the plan short on long paths
            forest = materialize(forest, "bfs-forest")
    return forest


def common_prefix_length(x: Column, y: Column) -> Column:
    """Number of leading positions where two arrays agree."""
    n = F.least(F.size(x), F.size(y))
    init = F.struct(F.lit(0).alias("k"), F.lit(True).alias("on"))

    def step(acc, i):
        same = acc["on"] & (F.element_at(x, i) == F.element_at(y, i))
        return F.struct(F.when(same, acc["k"] + 1).otherwise(acc["k"]).alias("k"), same.alias("on"))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), init, step)["k"]


def cycle_basis(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(u, v, cycle, length)``: one fundamental cycle per non-tree edge ``u < v``."""
    forest = bfs_forest(vertices, pairs)
    tree = forest.filter(F.col("parent").isNotNull()).select(
        F.least("vertex", "parent").alias("a"), F.greatest("vertex", "parent").alias("b")
    )
    non_tree = pairs.select("a", "b").distinct().join(tree, ["a", "b"], "left_anti")
    paths = forest.select("vertex", "path")
    joined = (
        non_tree.join(paths.select(F.col("vertex").alias("a"), F.col("path").alias("pu")), "a")
        .join(paths.select(F.col("vertex").alias("b"), F.col("path").alias("pv")), "b")
    )
    k = common_prefix_length(F.col("pu"), F.col("pv"))
    down = F.slice("pu", k, F.size("pu") - k + 1)
    up = F.reverse(F.slice("pv", k + 1, F.size("pv") - k))
    cycle = F.concat(down, up)
    return joined.select(
        F.col("a").alias("u"), F.col("b").alias("v"), cycle.alias("cycle"),
        F.size(cycle).cast("int").alias("length"),
    )


# --- ego networks -------------------------------------------------------------------------

def ego_edges(friends: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(ego, a, b)`` with ``a < b``: friend pairs of an ego joined by an edge.

    ``friends(ego, friend)`` are distinct list memberships without self
    references; ``pairs(a, b)`` the distinct undirected edges.  Each edge is
    expanded from its endpoint that fewer egos list (ties by id) and kept
    where the ego also lists the other endpoint (a semi join).  The rows
    made are the sum over edges of the smaller membership count, so a user
    that appears in every list costs nothing extra for its own edges; the
    plain expansion of every friend's adjacency would repeat a hot user's
    whole neighbourhood once per ego listing it.
    """
    members = friends.groupBy(F.col("friend").alias("v")).agg(F.count(F.lit(1)).alias("m"))
    # edges with an endpoint in no list belong to no ego network (inner joins)
    p = (
        pairs.select("a", "b")
        .join(members.select(F.col("v").alias("a"), F.col("m").alias("ma")), "a")
        .join(members.select(F.col("v").alias("b"), F.col("m").alias("mb")), "b")
    )
    a_first = (F.col("ma") < F.col("mb")) | ((F.col("ma") == F.col("mb")) & (F.col("a") < F.col("b")))
    oriented = p.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"),
    )
    expanded = oriented.join(friends.select("ego", F.col("friend").alias("x")), "x")
    inside = expanded.join(
        friends.select("ego", F.col("friend").alias("y")), ["ego", "y"], "left_semi"
    )
    return inside.select("ego", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def ego_neighbours(friends: DataFrame, edges: DataFrame) -> DataFrame:
    """``(ego, friend, neighbours)``: sorted neighbours of each friend inside its ego network."""
    sym = symmetrize(edges, group=["ego"]).select("ego", F.col("src").alias("friend"), "dst")
    nb = sym.groupBy("ego", "friend").agg(F.array_sort(F.collect_set("dst")).alias("neighbours"))
    return friends.select("ego", "friend").distinct().join(nb, ["ego", "friend"], "left").select(
        "ego", "friend",
        F.coalesce("neighbours", F.array().cast(nb.schema["neighbours"].dataType)).alias("neighbours"),
    )


def ego_component_stats(egos: DataFrame, friends: DataFrame, edges: DataFrame) -> DataFrame:
    """Per ego: vertices, edges, components and the size of the largest component."""
    verts = friends.select("ego", F.col("friend").alias("vertex"))
    comps = components_with_sizes(verts, edges, group=["ego"])
    per_comp = comps.select("ego", "component", "size").distinct()
    stats = per_comp.groupBy("ego").agg(
        F.sum("size").alias("n_vertices"), F.count(F.lit(1)).alias("n_components"),
        F.max("size").alias("largest"),
    )
    n_edges = edges.groupBy("ego").agg(F.count(F.lit(1)).alias("n_edges"))
    return egos.select("ego").distinct().join(stats, "ego", "left").join(n_edges, "ego", "left").select(
        "ego",
        F.coalesce("n_vertices", F.lit(0)).cast("bigint").alias("n_vertices"),
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce("n_components", F.lit(0)).cast("bigint").alias("n_components"),
        F.coalesce("largest", F.lit(0)).cast("bigint").alias("largest"),
    )


def _from_least(cycle: Column) -> Column:
    """A cycle rotated to begin at its least vertex."""
    at = F.array_position(cycle, F.array_min(cycle)).cast("int")
    return F.concat(F.slice(cycle, at, F.size(cycle)), F.slice(cycle, F.lit(1), at - 1))


def _short_cycles(arcs: DataFrame, g: list[str], longest: int) -> DataFrame:
    """Cycles of 3 and, if ``longest`` allows, 4 vertices, both ways round, from ``arcs(group..., src, dst, up, down)``.

    Every vertex sends its neighbours, in the order of their degrees, to each
    one above it.  Only these lists are shuffled, not every path of two steps;
    the top vertex then pairs the vertices that lead to the same last one.
    """
    near = arcs.groupBy(*g, F.col("up").alias("mid")).agg(F.array_sort(F.collect_list("down")).alias("around"))
    sent = near.select(*g, "mid", F.col("around.src").alias("ids"), F.posexplode("around").alias("place", "top"))
    sent = sent.filter(F.col("mid") < F.col("top")).select(
        *g, F.col("top.src").alias("top"), F.col("mid.src").alias("mid"), F.slice("ids", F.lit(1), F.col("place")).alias("lower")
    )
    steps = arcs.filter(F.col("down") < F.col("up")).agg(F.sum("down.degree")).first()[0] or 0
    sent = sent.repartition(steps // STEPS_PER_TASK + 1, *g, "top")
    # a vertex next to the top one is listed as reached from itself
    reached = sent.select(*g, "top", "mid", F.explode(F.concat("lower", F.array("mid"))).alias("last"))
    reached = reached.groupBy(*g, "top", "last").agg(
        F.sort_array(F.collect_list(F.when(F.col("mid") != F.col("last"), F.col("mid")))).alias("mids"),
        F.bool_or(F.col("mid") == F.col("last")).alias("closed"),
    )
    ends = reached.select(
        *g, F.least("top", "last").alias("a"), F.greatest("top", "last").alias("b"), "last", "closed", "mids",
        F.posexplode("mids").alias("place", "x"),
    )
    kind = arcs.schema["src"].dataType
    none = F.array().cast(T.ArrayType(kind))
    others = F.slice("mids", F.col("place") + 2, F.size("mids")) if longest > 3 else none
    # null stands for no fourth vertex; a triangle is met twice, with x and last in turn
    triangle = F.when(F.col("closed") & (F.col("x") < F.col("last")), F.array(F.lit(None).cast(kind))).otherwise(none)
    found = ends.select(*g, "a", "b", "x", F.explode(F.concat(others, triangle)).alias("y"))
    a, b, x, y = (F.col(name) for name in "abxy")
    three = F.sort_array(F.array(a, b, x))
    ways = (
        F.when(y.isNull(), F.array(three, F.array(three[0], three[2], three[1])))
        .when(x < a, F.array(F.array(x, a, y, b), F.array(x, b, y, a)))
        .otherwise(F.array(F.array(a, x, b, y), F.array(a, y, b, x)))
    )
    return found.select(*g, F.explode(ways).alias("cycle"))


def simple_cycles(pairs: DataFrame, max_length: int = 4, group=("ego",)) -> DataFrame:
    """Elementary cycles of 2..max_length vertices in both directions of distinct edges ``(group..., a, b)``.

    Every cycle is written from its least vertex and in arc direction, so an
    edge gives one cycle and each longer one appears twice.  It is found once:
    at its top vertex, the one of highest degree (ties by id), two half paths
    over lower vertices leave and meet.  Those of one or two steps meet in
    ``_short_cycles``; longer ones are joined.  Paths never climb to a vertex above
    their start, so hubs are not walked through again and again.
    ``max_length`` bounds the output, which can otherwise grow exponentially.
    """
    if max_length < 2:
        raise ValueError("max_length must be at least 2")
    g = list(group)
    both = symmetrize(pairs, g)
    degrees = both.groupBy(*g, "src").agg(F.count(F.lit(1)).alias("degree"))
    arcs = (
        both.join(degrees, [*g, "src"]).withColumn("up", F.struct("degree", "src")).drop("degree")
        .join(degrees.withColumnRenamed("src", "dst"), [*g, "dst"])
        .select(*g, "src", "dst", "up", F.struct("degree", F.col("dst").alias("src")).alias("down"))
    )
    arcs = materialize(arcs, "cycle-arcs")
    found = arcs.filter(F.col("src") < F.col("dst")).select(*g, F.array("src", "dst").alias("cycle"))
    if max_length > 2:
        found = found.unionByName(_short_cycles(arcs, g, max_length))
    half = arcs.filter(F.col("down") < F.col("up")).select(
        *g, F.col("up").alias("top"), F.col("dst").alias("last"), F.array("dst").alias("path")
    )
    halves = [half]
    onward = arcs.select(*g, F.col("src").alias("last"), F.col("dst").alias("next"), "down")
    for _ in range(2, (max_length + 1) // 2 + 1):
        half = half.join(onward, [*g, "last"]).filter(
            (F.col("down") < F.col("top")) & ~F.array_contains("path", F.col("next"))
        ).select(*g, "top", F.col("next").alias("last"), F.concat("path", F.array("next")).alias("path"))
        halves.append(half)
    for length in range(5, max_length + 1):
        there, back = halves[(length + 1) // 2 - 1], halves[length // 2 - 1].withColumnRenamed("path", "other")
        inner = F.slice("path", F.lit(1), F.size("path") - 1)
        # of the two ways round, keep the one that leaves by the lesser vertex
        met = there.join(back, [*g, "top", "last"]).filter(
            (F.element_at("path", 1) < F.element_at("other", 1)) & ~F.arrays_overlap(inner, F.col("other"))
        )
        home = F.reverse(F.slice("other", F.lit(1), F.size("other") - 1))
        once = met.select(*g, _from_least(F.concat(F.array("top.src"), F.col("path"), home)).alias("cycle"))
        turned = F.concat(F.slice("cycle", 1, 1), F.reverse(F.slice("cycle", F.lit(2), F.size("cycle"))))
        found = found.unionByName(once.select(*g, F.explode(F.array("cycle", turned)).alias("cycle")))
    return found.select(*g, "cycle", F.size("cycle").cast("int").alias("length"))


def md5_unit(seed: str, a: Column, b: Column) -> Column:
    """The integer of the first 8 hex digits of md5(seed:a:b), divided by 2^32."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), a.cast("string"), b.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def edge_retention_profile(vertices: DataFrame, pairs: DataFrame, levels, seed: str) -> DataFrame:
    """Per level p: kept edges and the vertex count of the largest component.

    Edge ``{a, b}`` is kept at level p when its seeded hash is below p, so
    kept sets grow with p.  All levels run as one grouped component job.
    """
    levels = [float(p) for p in levels]
    spark = pairs.sparkSession
    h = pairs.select("a", "b", md5_unit(seed, F.col("a"), F.col("b")).alias("h"))
    kept = h.select("a", "b", F.explode(F.filter(
        F.array(*[F.lit(p) for p in levels]), lambda p: F.col("h") < p
    )).alias("p"))
    kept_counts = kept.groupBy("p").agg(F.count(F.lit(1)).alias("kept_edges"))
    labels = component_labels(kept.select("p", "a", "b"), group=["p"])
    biggest = labels.groupBy("p", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("p").agg(
        F.max("size").alias("largest_edge_component")
    )
    has_vertex = F.lit(1 if not vertices.isEmpty() else 0)
    level_df = spark.createDataFrame([(p,) for p in levels], "p double")
    return level_df.join(kept_counts, "p", "left").join(biggest, "p", "left").select(
        "p",
        F.coalesce("kept_edges", F.lit(0)).cast("bigint").alias("kept_edges"),
        F.greatest(F.coalesce("largest_edge_component", F.lit(0)), has_vertex).cast("bigint").alias("largest"),
    )
