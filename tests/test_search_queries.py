"""Search-result jobs checked against SQL statements of the same results."""

import pytest

from conftest import assert_same_rows, duck_sql
from netsift.plans import pages


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_first_n_per_group_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = pages.first_n_per_group(spark, root).toPandas()
    want = duck_sql(root, pages.FIRST_N_PER_GROUP_SQL)
    assert_same_rows(got, want[got.columns.tolist()], ["query_id", "rank"])


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_search_result_coverage_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = pages.search_result_coverage(spark, root).toPandas()
    want = duck_sql(root, pages.SEARCH_RESULT_COVERAGE_SQL)
    assert_same_rows(got, want[got.columns.tolist()], ["grp"])


def test_snapshot_lookup_matches_sql(spark, sf_small):
    got = pages.snapshot_lookup(spark, sf_small).select(
        "query_id", "rank", "url", "snap_id", "fetched_at", "status"
    ).toPandas()
    want = duck_sql(sf_small, pages.SNAPSHOT_LOOKUP_SQL)
    assert_same_rows(got, want[got.columns.tolist()], ["query_id", "rank"])
