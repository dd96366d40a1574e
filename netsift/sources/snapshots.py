"""Stored fetches: successful captures and the latest one per URL.

The latest capture of a URL is found in two steps so that no shuffle carries
page bodies.  First an aggregate over the light columns
``(url, fetched_at, snap_id)`` picks each URL's winner and remembers where it is
stored: its file and its row in that file.  Partial aggregation makes a URL with
millions of captures cheap.  These places become bitmaps, one bit a stored row,
which are broadcast to the scan that reads the bodies.
"""

from __future__ import annotations

import functools
import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.session import materialize

# Bitmaps broadcast at once: 64 MB, for up to 500 million rows.  More are read in turns, each over its own files.
BITMAP_BYTES, BROADCAST_BYTES = 4096, 64 << 20
PAGE_COLUMNS = ("snap_id", "url", "fetched_at", "status", "html")


def has_html(df: DataFrame | None = None) -> Column:
    return F.col("html").isNotNull() & (F.length("html") > 0)


def usable_page() -> Column:
    """A fetch with status 200 and non-empty markup."""
    return (F.col("status") == 200) & has_html()


def successful_fetch() -> Column:
    """A fetch with status 200 and either non-empty markup or a stored body."""
    return (F.col("status") == 200) & (has_html() | F.col("content").isNotNull())


def place() -> Column:
    """Where a row of a Parquet table is stored: its file and its number in it."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def has_places(df: DataFrame) -> bool:
    """Whether ``df`` reads Parquet files directly, with nothing but filters on top."""
    try:
        df.select(place())
    except AnalysisException:
        return False
    return True


def rows_at(df: DataFrame, places: DataFrame, turn_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The rows of ``df`` that are stored at ``places(file, row)``, found while scanning."""
    names = ["_file", "_bucket", "_bits"]
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("row"))
    bitmaps = places.groupBy(F.col("file").alias(names[0]), F.bitmap_bucket_number("row").alias(names[1])).agg(bits.alias(names[2]))
    bitmaps = materialize(bitmaps, "chosen-rows")
    turns = max(1, math.ceil(bitmaps.count() * BITMAP_BYTES / turn_bytes))
    number = F.bitmap_bit_position(F.col("_row"))
    byte = F.conv(F.hex(F.substring(F.col(names[2]), (F.floor(number / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    parts = []
    for turn in range(turns):
        mine = lambda file: F.pmod(F.xxhash64(file), F.lit(turns)) == turn
        scanned = df.filter(mine(F.col("_metadata.file_path"))) if turns > 1 else df
        scanned = scanned.select("*", F.col("_metadata.file_path").alias(names[0]), F.col("_metadata.row_index").alias("_row"))
        scanned = scanned.withColumn(names[1], F.bitmap_bucket_number("_row"))
        chosen = F.broadcast(bitmaps.filter(mine(F.col(names[0]))) if turns > 1 else bitmaps)
        found = scanned.join(chosen, names[:2]).filter(F.getbit(byte, (number % 8).cast("int")) == 1)
        parts.append(found.select(*df.columns))
    return functools.reduce(DataFrame.unionByName, parts)


def latest_by(df: DataFrame, keys: list[str], order: list[str], id_col: str = "snap_id", among: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` that are last per ``keys`` by ``order`` (then ``id_col``).

    ``id_col`` must be unique.  ``among`` limits the result to its keys.  A
    stored table is read at the winners' places; any other frame is joined to
    the winners by ``id_col``.
    """
    order_cols = list(dict.fromkeys(order + [id_col]))
    stored = has_places(df)
    light = df.select(*keys, *order_cols, (place() if stored else F.col(id_col)).alias("_at"))
    winners = light.groupBy(*keys).agg(F.max_by("_at", F.struct(*order_cols)).alias("_at"))
    if among is not None:
        winners = winners.join(among.select(*keys).distinct(), keys, "left_semi")
    if stored:
        return rows_at(df, winners.select("_at.*"))
    return df.join(winners.select(F.col("_at").alias(id_col)), id_col, "left_semi")


def latest_pages(snapshots: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """The latest status-200 capture with non-empty html of every URL (of ``among``, if given)."""
    return latest_by(snapshots.filter(usable_page()), ["url"], ["fetched_at"], among=among).select(*PAGE_COLUMNS)


def latest_successful(snapshots: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """The latest successful fetch (html or binary body) of every URL (of ``among``, if given)."""
    return latest_by(snapshots.filter(successful_fetch()), ["url"], ["fetched_at"], among=among)
