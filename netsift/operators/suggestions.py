"""Who to befriend: the people who share most friends with someone, exactly and without pairing a star's friends.

A person with many friends would pair each of them with every other.  Common
friends are therefore counted in two ways.  People with up to ``popular``
friends send their list to each of them; whoever receives these lists counts in
one go how often everyone occurs, and only those that can still be among the
first go on.  Popular friends are compared as sets: people with the same popular
friends form one class, classes are compared with each other, and each class
passes on its least ids only, as ties go to them.  Lists hold short numbers in
place of ids; these are in the order of the ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.graph import symmetrize
from netsift.session import materialize

# Nobody receives more than the square of this many numbers: 16 MB.
POPULAR = 2000


def _numbered(people: DataFrame) -> DataFrame:
    """``people(id, ...)`` with a ``number`` from 0 in the order of their ids."""
    placed = materialize(people.orderBy("id").withColumn("place", F.monotonically_increasing_id()), "people")
    part = F.shiftright("place", 33)
    parts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("start"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", (before - F.col("start")).alias("shift"))
    kind = "int" if placed.count() < 2 ** 31 else "bigint"
    numbered = placed.join(F.broadcast(parts), part == F.col("part"))
    return materialize(numbered.select(*people.columns, (F.col("place") + F.col("shift")).cast(kind).alias("number")), "numbered-people")


def _most_met(k: int):
    """Arrow function over the lists ``(user_id, via, friends)`` that one user receives; a popular friend sends null.

    Leaves out the user's friends, and whoever can't be among the first ``k``
    even if all of the user's popular friends were common ones.
    """

    def count(lists: pa.Table) -> pa.Table:
        user, stars = lists["user_id"][0].as_py(), lists["friends"].null_count
        people, met = np.unique(lists["friends"].combine_chunks().flatten().to_numpy(), return_counts=True)
        new = ~np.isin(people, lists["via"].to_numpy()) & (people != user)
        people, met = people[new], met[new]
        if not stars:
            first = np.argsort(-met, kind="stable")[:k]
        else:
            first = met >= (np.partition(met, -k)[-k] - stars if len(met) > k else 0)
        people, met = people[first], met[first]
        return pa.table({"user_id": np.full(len(people), user), "candidate": people.astype("int64"), "met": met.astype("int64")})

    return count


def _first(rows: DataFrame, key: str, order: list, most: int) -> DataFrame:
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy(*order))).filter(F.col("place") <= most)


def friend_suggestions(pairs: DataFrame, k: int = 10, popular: int = POPULAR) -> DataFrame:
    """``(user_id, rank, candidate, common)`` from undirected friendships ``pairs(a, b)``.

    A candidate has a friend in common with the user and isn't one yet.  The
    ``k`` with most common friends are kept, ties by least id.  People with more
    than ``popular`` friends count as popular.
    """
    arcs = materialize(symmetrize(pairs), "friend-arcs")
    people = _numbered(arcs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree")))
    for end in ("src", "dst"):
        ends = people.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number"), F.col("degree").alias(f"{end}_degree"))
        arcs = arcs.join(ends, end).drop(end).withColumnRenamed(f"{end}_number", end)
    arcs = materialize(arcs, "friend-degrees")
    usual, star = F.col("src_degree") <= popular, F.col("dst_degree") > popular
    stars = arcs.filter(star).groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("stars"))
    stars = materialize(stars, "popular-friends")

    # The friends of everyone who isn't popular, by how often friends who aren't popular list them.
    sent = arcs.filter(usual).groupBy(F.col("src").alias("via")).agg(
        F.collect_list("dst").alias("friends"), F.collect_list(F.when(~star, F.col("dst"))).alias("receivers")
    )
    sent = sent.select(F.explode("receivers").alias("user_id"), "via", "friends")
    unsent = arcs.filter(usual & star).select(F.col("src").alias("user_id"), F.col("dst").alias("via"), F.lit(None).alias("friends"))
    met = sent.unionByName(unsent).groupBy("user_id").applyInArrow(_most_met(k), "user_id long, candidate long, met long")
    met = met.join(stars.select(F.col("src").alias("user_id"), F.col("stars").alias("mine")), "user_id", "left")
    met = met.join(stars.select(F.col("src").alias("candidate"), F.col("stars").alias("theirs")), "candidate", "left")
    shared = F.coalesce(F.size(F.array_intersect("mine", "theirs")), F.lit(0))
    met = met.select("user_id", "candidate", (F.col("met") + F.greatest(shared, F.lit(0))).alias("common"))

    # All friends of the few popular people.
    asked = arcs.filter(~usual).select(F.col("src").alias("user_id"), F.col("dst").alias("via"))
    asked = asked.join(arcs.select(F.col("src").alias("via"), F.col("dst").alias("candidate")), "via").filter("user_id != candidate")
    met = met.unionByName(asked.groupBy("user_id", "candidate").agg(F.count(F.lit(1)).alias("common")))

    # A user passes over itself and its friends, of whom it has no more than ``popular``.
    enough = k + 1 + popular
    members = _first(stars.select("stars", F.col("src").alias("candidate")), "stars", ["candidate"], enough).drop("place")
    sets = stars.select("stars").distinct().withColumn("star", F.explode("stars"))
    alike = sets.join(sets.select(F.col("stars").alias("theirs"), "star"), "star").groupBy("stars", "theirs").agg(F.count(F.lit(1)).alias("common"))
    listed = alike.join(members.withColumnRenamed("stars", "theirs"), "theirs").select("stars", "candidate", "common")
    listed = _first(listed, "stars", [F.desc("common"), "candidate"], enough)
    listed = listed.groupBy("stars").agg(F.array_sort(F.collect_list(F.struct("place", "candidate", "common"))).alias("listed"))
    friends = arcs.filter(usual).groupBy("src").agg(F.collect_list("dst").alias("friends"))
    new = F.filter("listed", lambda x: (x["candidate"] != F.col("src")) & ~F.array_contains("friends", x["candidate"]))
    through_stars = friends.join(stars, "src").join(listed, "stars").select(F.col("src").alias("user_id"), F.explode(F.slice(new, 1, k)).alias("x"))
    through_stars = through_stars.select("user_id", "x.candidate", "x.common")

    found = met.unionByName(through_stars).groupBy("user_id", "candidate").agg(F.max("common").alias("common"))
    found = found.join(arcs.select(F.col("src").alias("user_id"), F.col("dst").alias("candidate")), ["user_id", "candidate"], "left_anti")
    found = _first(found, "user_id", [F.desc("common"), "candidate"], k)
    for name in ("user_id", "candidate"):
        found = found.join(people.select(F.col("number").alias(name), F.col("id").alias(f"{name}_id")), name).drop(name)
    return found.select(
        F.col("user_id_id").alias("user_id"), F.col("place").alias("rank"), F.col("candidate_id").alias("candidate"),
        F.col("common").cast("bigint").alias("common"),
    )
