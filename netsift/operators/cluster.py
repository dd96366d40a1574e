"""Clustering and projection of group profiles: k-means, Ward, spectral, PCA.

Inputs are long-form profiles ``(id, term, value)`` with every term present
for every id (zeros included), or the matching dense matrix rows
``(id, freqs)``.  k-means and PCA use MLlib; Ward merges mutual nearest
pairs in Spark rounds; the spectral job builds the nearest-neighbour
affinity graph with joins and embeds it by MLlib's distributed SVD.

Pairwise distances are an equi join on ``term`` followed by a partial sum
per pair.  The profiles are one row per group (city), a dimension that
stays small as the page corpus grows, so the quadratic pair table is over
groups, never over pages.
"""

from __future__ import annotations

import itertools

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.linalg.distributed import IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators import graph as gr
from netsift.session import ensure_checkpoint_dir, materialize


def number_by_least(labels: DataFrame, key: str = "grp", label: str = "label") -> DataFrame:
    """Renumber clusters 0.. in order of their least member."""
    least = labels.groupBy(label).agg(F.min(key).alias("_least"))
    order = Window.orderBy("_least")
    ids = least.select(label, (F.row_number().over(order) - 1).cast("int").alias("cluster"))
    return labels.join(ids, label).select(key, "cluster")


def kmeans(
    matrix: DataFrame, k: int = 4, seed: int = 0
) -> DataFrame:
    """``(grp, cluster)`` by Euclidean k-means on the frequency vectors.

    Run to convergence (tolerance 0), so the assignment is a fixed point of
    the means.
    """
    ensure_checkpoint_dir(matrix.sparkSession)
    # MLlib passes over its input many times: materialise the small matrix once.
    data = matrix.select("grp", array_to_vector("freqs").alias("features")).checkpoint()
    # k clusters cannot all be filled by fewer distinct vectors.
    n_distinct = data.select("features").distinct().count()
    k_fit = max(min(k, n_distinct), 1)
    if k_fit == 1:
        return number_by_least(data.select("grp", F.lit(0).alias("label")))
    for attempt in itertools.count(seed):
        model = KMeans(
            k=k_fit, seed=attempt, maxIter=2**31 - 1, tol=0.0, featuresCol="features"
        ).fit(data)
        labels = model.transform(data).select("grp", F.col("prediction").alias("label"))
        # a seeding that leaves a cluster empty is retried with the next seed
        if labels.select("label").distinct().count() == k_fit:
            break
    return number_by_least(labels)


def pair_distances(vectors: DataFrame, key: str = "cid") -> DataFrame:
    """``(a, b, d2)`` with ``a < b``: squared Euclidean distances over dense long-form vectors."""
    left = vectors.select(F.col(key).alias("a"), "term", F.col("value").alias("va"))
    right = vectors.select(F.col(key).alias("b"), "term", F.col("value").alias("vb"))
    return (
        left.join(right, "term")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum((F.col("va") - F.col("vb")) ** 2).alias("d2"))
    )


def ward(profile: DataFrame, k: int = 4) -> DataFrame:
    """``(grp, cluster)``: agglomerative Ward clustering cut at ``k`` clusters.

    Each round every cluster finds its cheapest partner (merge cost
    ``na*nb/(na+nb) * |ca - cb|^2``, ties by the pair of least members) and
    mutual pairs merge, which yields the same tree as merging one pair at a
    time because Ward's cost is reducible.  The cut keeps the ``n - k``
    cheapest merges of the whole tree.
    """
    spark = profile.sparkSession
    ensure_checkpoint_dir(spark)
    profile = profile.select("grp", "term", "freq").checkpoint()
    cent = profile.select(F.col("grp").alias("cid"), "term", F.col("freq").cast("double").alias("value"))
    sizes = profile.select(F.col("grp").alias("cid")).distinct().withColumn("n", F.lit(1).cast("bigint"))
    cent, sizes = cent.checkpoint(), sizes.checkpoint()
    n_groups = sizes.count()
    merges = []
    clusters = n_groups
    while clusters > 1:
        d = pair_distances(cent).join(sizes.select(F.col("cid").alias("a"), F.col("n").alias("na")), "a").join(
            sizes.select(F.col("cid").alias("b"), F.col("n").alias("nb")), "b"
        )
        cost = d.select("a", "b", (F.col("na") * F.col("nb") / (F.col("na") + F.col("nb")) * F.col("d2")).alias("cost"))
        both = cost.select(F.col("a").alias("me"), F.col("b").alias("other"), "cost", "a", "b").unionByName(
            cost.select(F.col("b").alias("me"), F.col("a").alias("other"), "cost", "a", "b")
        )
        # Written once: a cost added up again could differ in its last digits.
        nearest = materialize(both.groupBy("me").agg(F.min(F.struct("cost", "a", "b")).alias("best")), "ward-nearest")
        # a pair merges when each side is the other's cheapest partner
        from_a = nearest.filter(F.col("me") == F.col("best.a")).select("best.a", "best.b", "best.cost")
        from_b = nearest.filter(F.col("me") == F.col("best.b")).select("best.a", "best.b")
        mutual = from_a.join(from_b, ["a", "b"]).select("a", "b", "cost")
        mutual = materialize(mutual, "ward-merges")
        n_merged = mutual.count()
        if n_merged == 0:
            raise RuntimeError("no mutual nearest pair found")
        merges.append(mutual)
        # cluster b joins cluster a (a is the least member of the merged cluster)
        remap = mutual.select(F.col("b").alias("cid"), F.col("a").alias("to"))
        moved = sizes.join(remap, "cid", "left").select("cid", F.coalesce("to", "cid").alias("new"), "n")
        cent = (
            cent.join(moved, "cid")
            .groupBy(F.col("new").alias("cid"), "term")
            .agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value"))
        )
        cent = materialize(cent, "ward-centroids")
        sizes = materialize(moved.groupBy(F.col("new").alias("cid")).agg(F.sum("n").alias("n")), "ward-sizes")
        clusters -= n_merged
    all_merges = merges[0] if merges else spark.createDataFrame([], "a string, b string, cost double")
    for m in merges[1:]:
        all_merges = all_merges.unionByName(m)
    keep = max(n_groups - k, 0)
    order = Window.orderBy("cost", "a", "b")
    cut = all_merges.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= keep).select("a", "b")
    verts = profile.select(F.col("grp").alias("vertex")).distinct()
    labels = gr.components_with_sizes(verts, cut) if keep else verts.withColumn("component", F.col("vertex"))
    return number_by_least(labels.select(F.col("vertex").alias("grp"), F.col("component").alias("label")))


def knn_affinity(profile: DataFrame, n_neighbors: int = 3) -> DataFrame:
    """``(a, b, weight)``: symmetric nearest-neighbour affinity between groups.

    Each group counts as one of its own neighbours; the affinity of a pair is
    ``(A + A^T) / 2`` with ``A`` the neighbour indicator.
    """
    vec = profile.select(F.col("grp").alias("cid"), "term", F.col("freq").cast("double").alias("value"))
    d = pair_distances(vec)
    both = d.select(F.col("a").alias("me"), F.col("b").alias("other"), "d2").unionByName(
        d.select(F.col("b").alias("me"), F.col("a").alias("other"), "d2")
    )
    # the group itself takes the first neighbour slot
    order = Window.partitionBy("me").orderBy("d2", "other")
    knn = both.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= n_neighbors - 1)
    ind = knn.select(F.least("me", "other").alias("a"), F.greatest("me", "other").alias("b"))
    return ind.groupBy("a", "b").agg((F.count(F.lit(1)) / F.lit(2.0)).alias("weight"))


def spectral_embedding(affinity: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """``(grp, freqs)``: each group's place along the ``k`` smoothest directions of the affinity graph.

    These are the leading eigenvectors of the affinity matrix scaled by the
    groups' degrees, halved and shifted so that no eigenvalue is negative and
    MLlib's singular vectors are the eigenvectors.
    """
    numbered = materialize(groups.select("grp", (F.row_number().over(Window.orderBy("grp")) - 1).cast("bigint").alias("index")), "groups")
    n = numbered.count()
    both = affinity.select(F.col("a").alias("grp"), F.col("b").alias("other"), "weight").unionByName(
        affinity.select(F.col("b").alias("grp"), F.col("a").alias("other"), "weight")
    )
    degrees = both.groupBy("grp").agg(F.sum("weight").alias("degree"))
    # A group without neighbours stands for itself alone.
    known = materialize(numbered.join(degrees, "grp", "left").fillna(1.0, ["degree"]), "group-degrees")
    other = known.select(F.col("grp").alias("other"), F.col("index").alias("j"), F.col("degree").alias("other_degree"))
    scaled = both.join(known, "grp").join(other, "other").select(
        "index", "j", (F.col("weight") / F.sqrt(F.col("degree") * F.col("other_degree")) / 2).alias("value")
    )
    itself = known.join(degrees.select("grp"), "grp", "left_anti").select("index", F.col("index").alias("j"), F.lit(0.5).alias("value"))
    shift = known.select("index", F.col("index").alias("j"), F.lit(0.5).alias("value"))
    cells = scaled.unionByName(itself).unionByName(shift).groupBy("index", "j").agg(F.sum("value").alias("value"))
    places = F.map_from_entries(F.collect_list(F.struct("j", "value")))
    rows = cells.groupBy("index").agg(places.alias("cells")).select(
        "index", array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda j: F.coalesce(F.col("cells")[j.cast("bigint")], F.lit(0.0)))).alias("vector")
    )
    found = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector")).computeSVD(min(k, n), computeU=True)
    vectors = found.U.rows.map(lambda row: (row.index, row.vector.toArray().tolist())).toDF("index long, place array<double>")
    # Rounded, so that groups at one place count as equal.
    return vectors.join(known, "index").select(
        "grp", F.transform("place", lambda x: F.round(x / F.sqrt("degree"), 9)).alias("freqs")
    )


def spectral(profile: DataFrame, k: int = 4, n_neighbors: int = 3, seed: int = 0) -> DataFrame:
    """``(grp, cluster)``: k-means on the spectral embedding of the nearest-neighbour graph."""
    profile = materialize(profile.select("grp", "term", "freq"), "profile")
    affinity = materialize(knn_affinity(profile, n_neighbors), "affinity")
    groups = profile.select("grp").distinct()
    if groups.isEmpty():
        return groups.withColumn("cluster", F.lit(0))
    return kmeans(spectral_embedding(affinity, groups, k), k, seed)


def pca_project(matrix: DataFrame) -> DataFrame:
    """``(grp, pc1, pc2)``: centred projection on the two leading principal axes.

    Each axis is signed so that its entry of greatest absolute value is
    positive (the axes are model parameters, d by 2, read on the driver).
    """
    ensure_checkpoint_dir(matrix.sparkSession)
    data = matrix.select("grp", array_to_vector("freqs").alias("raw")).checkpoint()
    centred = StandardScaler(withMean=True, withStd=False, inputCol="raw", outputCol="features").fit(data).transform(data)
    n_features = data.first()["raw"].size
    k = min(2, n_features)
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(centred)
    pc = model.pc.toArray()
    signs = []
    for j in range(k):
        col = pc[:, j]
        top = max(range(len(col)), key=lambda i: abs(col[i]))
        signs.append(1.0 if col[top] >= 0 else -1.0)
    while len(signs) < 2:
        signs.append(0.0)
    arr = vector_to_array("pcs")
    return model.transform(centred).select(
        "grp",
        (F.try_element_at(arr, F.lit(1)) * signs[0]).alias("pc1"),
        F.coalesce(F.try_element_at(arr, F.lit(2)) * signs[1], F.lit(0.0)).alias("pc2"),
    )
