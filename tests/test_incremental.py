"""Streamed and merged jobs give the batch result in any batch split, and survive restarts."""

import os

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck_sql
from netsift.plans import archive
from netsift.sinks.current_pages import CURRENT_PAGES_SQL, CurrentPagesTable
from netsift.sources.tables import read_table, table_path
from netsift.streaming import index_stream


def _write_parts(src: str, folder: str, n_parts: int, order_col: str, reverse_first: bool = True):
    """Copy a stored table into ``n_parts`` files; the first part holds the latest rows."""
    table = pq.read_table(src).sort_by(order_col)
    n = table.num_rows
    cuts = [round(i * n / n_parts) for i in range(n_parts + 1)]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(n_parts)]
    if reverse_first:
        # later lines arrive first, earlier ones late
        parts = parts[::-1]
    os.makedirs(folder, exist_ok=True)
    return [(os.path.join(folder, f"part-{i:03d}.parquet"), part) for i, part in enumerate(parts)]


def test_index_stream_matches_batch_and_resumes(spark, sf_odd, workdir):
    src = os.path.join(workdir, "index_in")
    parts = _write_parts(table_path(sf_odd, "crawl_index"), src, 4, "seq")
    for path, part in parts[:2]:
        pq.write_table(part, path)
    work = os.path.join(workdir, "index_job")
    first = index_stream.latest_capture_from_stream(spark, src, work, files_per_batch=1)
    assert first.count() > 0
    # the query stops; two more files arrive; the query resumes from its checkpoint
    for path, part in parts[2:]:
        pq.write_table(part, path)
    got = index_stream.latest_capture_from_stream(spark, src, work, files_per_batch=1).toPandas()
    want = archive.latest_capture(spark, sf_odd).toPandas()
    assert_same_rows(got, want[got.columns.tolist()], ["crawl", "url"])
    # resuming with nothing new changes nothing
    again = index_stream.latest_capture_from_stream(spark, src, work, files_per_batch=1).toPandas()
    assert_same_rows(again, want[got.columns.tolist()], ["crawl", "url"])


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_snapshot_merge_any_order_and_rerun(spark, request, folder, workdir):
    from pyspark.sql import functions as F

    root = request.getfixturevalue(folder)
    snaps = read_table(spark, root, "snapshots")
    bucket = F.pmod(F.xxhash64("snap_id"), F.lit(3))
    batches = {f"b{i}": snaps.filter(bucket == i) for i in range(3)}
    want = duck_sql(root, CURRENT_PAGES_SQL)
    results = []
    for order in (["b0", "b1", "b2"], ["b2", "b0", "b1"]):
        table = CurrentPagesTable(os.path.join(workdir, "pages-" + "".join(order)))
        for name in order:
            assert table.merge(batches[name], name)
        # rerunning a batch is a no-op
        assert not table.merge(batches[order[0]], order[0])
        got = table.read(spark).drop("html", "content").toPandas()
        results.append(got)
    keys = results[0].columns.tolist()
    for got in results:
        assert_same_rows(got, want[keys], ["url"])
