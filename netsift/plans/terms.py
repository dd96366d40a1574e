"""Term profiles: which dictionary terms the listed pages of each group mention.

The flagship job.  Search results list pages per city group; each listed
page's text is reduced to its noun lemmas through a lexicon; a dictionary
term matches a page when they share a lemma; and every group gets, per term,
the share of its listed results whose page matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.operators import text as tx
from netsift.operators.html import parse_pages
from netsift.sources.snapshots import latest_pages
from netsift.sources.tables import read_table



def page_lemmas(snapshots: DataFrame, lexicon: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """``(url, lemma)`` over the latest usable capture of every URL.

    ``urls`` restricts the pages before the page pass, so only listed pages
    are parsed.
    """
    pages = latest_pages(snapshots, among=urls)
    texts = parse_pages(pages.select("url", "html"), key="url", elements=False)
    return tx.lemma_sets(texts, "url", lexicon)


def url_term_matches(snapshots, terms, lexicon, urls=None) -> DataFrame:
    """``(url, term, n_shared)`` for every page URL and cleaned term sharing a lemma."""
    return tx.dictionary_match(
        page_lemmas(snapshots, lexicon, urls), "url", tx.term_lemmas(terms, lexicon)
    )


def term_page_counts_df(results: DataFrame, snapshots, terms, lexicon) -> DataFrame:
    """``(grp, term, n, total)`` with zeros for every group and cleaned term."""
    listed = results.select("grp", "url")
    # pre-aggregate: one row per (grp, url) with its number of listings
    per_url = listed.groupBy("grp", "url").agg(F.count("*").alias("c"))
    matches = url_term_matches(snapshots, terms, lexicon, urls=listed).select("url", "term")
    hits = per_url.join(matches, "url").groupBy("grp", "term").agg(F.sum("c").alias("n"))
    totals = listed.groupBy("grp").agg(F.count("*").alias("total"))
    # The report has one row per group and term by definition (a zero where no
    # listed page matches).  The grid is a spine: terms get dense numbers, each
    # group row expands over 0..n_terms-1, and an equi join on the number
    # brings the term back.
    dictionary = tx.clean_terms(terms).select("term")
    numbered = dictionary.select(
        "term", (F.row_number().over(Window.orderBy("term")) - 1).alias("term_no")
    )
    n_terms = numbered.count()
    spine = totals.select(
        "grp", "total", F.explode(F.sequence(F.lit(0), F.lit(n_terms - 1))).alias("term_no")
    ) if n_terms else totals.select("grp", "total", F.lit(None).cast("int").alias("term_no"))
    grid = spine.join(numbered, "term_no").select("grp", "total", "term")
    return (
        grid.join(hits, ["grp", "term"], "left")
        .select("grp", "term", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                F.col("total").cast("long").alias("total"))
    )


def group_term_profile_df(results, snapshots, terms, lexicon) -> DataFrame:
    counts = term_page_counts_df(results, snapshots, terms, lexicon)
    return counts.select(
        "grp", "term", "n", (F.col("n") / F.col("total")).cast("double").alias("freq")
    )


def frequency_matrix_df(profile: DataFrame) -> DataFrame:
    """One row per group: the sorted term list and the group's frequencies in that order."""
    pairs = F.array_sort(F.collect_list(F.struct("term", "freq")))
    return profile.groupBy("grp").agg(pairs.alias("p")).select(
        "grp",
        F.transform("p", lambda x: x["term"]).alias("terms"),
        F.transform("p", lambda x: x["freq"]).alias("freqs"),
    )


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "search_results"),
        read_table(spark, root, "snapshots"),
        read_table(spark, root, "terms"),
        read_table(spark, root, "lexicon"),
    )


# --- queries -----------------------------------------------------------------

def group_term_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each group's listed results whose page mentions each term."""
    return group_term_profile_df(*_inputs(spark, root))


def term_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matching listed results per group and term, zeros included, with group totals."""
    return term_page_counts_df(*_inputs(spark, root))


def frequency_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Group-by-term frequency matrix, one row per group."""
    return frequency_matrix_df(group_term_profile(spark, root))


def lemma_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct noun lemmas of every stored page with markup."""
    snaps = read_table(spark, root, "snapshots").filter(F.col("html").isNotNull())
    texts = parse_pages(snaps.select("snap_id", "html"), elements=False)
    return tx.lemma_sets(texts, "snap_id", read_table(spark, root, "lexicon"))


def dictionary_match(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary terms each page URL mentions, by shared noun lemma."""
    snaps = read_table(spark, root, "snapshots")
    return url_term_matches(
        snaps, read_table(spark, root, "terms"), read_table(spark, root, "lexicon")
    )


def write_profile(profile: DataFrame, matrix: DataFrame, out_dir: str) -> None:
    """Write the long profile and the group-by-term matrix as Parquet tables."""
    profile.write.mode("overwrite").parquet(f"{out_dir}/profile")
    matrix.write.mode("overwrite").parquet(f"{out_dir}/matrix")


# --- clustering of the group profiles ---------------------------------------------

def kmeans_term_profiles(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Cities grouped into k clusters by Euclidean k-means on their term profiles."""
    from netsift.operators import cluster

    return cluster.kmeans(frequency_matrix(spark, root), k)


def ward_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Bottom-up Ward clustering of the cities' term profiles, cut at k clusters."""
    from netsift.operators import cluster

    return cluster.ward(group_term_profile(spark, root), k)


def spectral_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Clusters of the cities' nearest-neighbour graph in its spectral embedding."""
    from netsift.operators import cluster

    return cluster.spectral(group_term_profile(spark, root), k)


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    """Two-dimensional principal component coordinates of the cities' term profiles."""
    from netsift.operators import cluster

    return cluster.pca_project(frequency_matrix(spark, root))
