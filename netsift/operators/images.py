"""Images: header metadata, size filter, file names and an exact seeded split.

Header parsing is a small per-row helper run as an Arrow-batched pandas UDF
over the binary column; it reads at most the bytes up to the size fields.
Everything else is JVM expressions.  The split gives exact sizes without a
global sort: rows are hashed into 65,536 buckets, bucket sizes (a bounded
table) locate the cut, and only the one bucket that straddles it is ranked.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.functions.urls import decode_path_style, last_segment

# Start-of-frame markers of JPEG that carry the image size (not DHT, JPG, DAC).
JPEG_SOF = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
# JPEG markers that stand alone, without a length field.
JPEG_STANDALONE = frozenset(range(0xD0, 0xD9)) | {0x01}

HEADER_TYPE = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
])


def _jpeg_size(b: bytes):
    i, n = 2, len(b)
    while i + 1 < n:
        if b[i] != 0xFF:
            return None
        while i < n and b[i] == 0xFF:
            i += 1
        if i >= n:
            return None
        marker = b[i]
        i += 1
        if marker in JPEG_STANDALONE:
            continue
        if marker == 0xD9 or i + 2 > n:
            return None
        seg_len = struct.unpack(">H", b[i:i + 2])[0]
        if marker in JPEG_SOF:
            if i + 7 > n:
                return None
            height, width = struct.unpack(">HH", b[i + 3:i + 7])
            return width, height
        if marker == 0xDA or seg_len < 2:
            return None
        i += seg_len
    return None


def image_header(b: bytes | None):
    """``(format, width, height)`` from an image's first bytes, or all null."""
    if b is None:
        return None, None, None
    b = bytes(b)
    if b[:8] == b"\x89PNG\r\n\x1a\n":
        if len(b) >= 24 and b[12:16] == b"IHDR":
            w, h = struct.unpack(">II", b[16:24])
            return "png", w, h
        return None, None, None
    if b[:6] in (b"GIF87a", b"GIF89a"):
        if len(b) >= 10:
            w, h = struct.unpack("<HH", b[6:10])
            return "gif", w, h
        return None, None, None
    if b[:4] == b"RIFF" and b[8:12] == b"WEBP":
        if b[12:16] == b"VP8X" and len(b) >= 30:
            w = int.from_bytes(b[24:27], "little") + 1
            h = int.from_bytes(b[27:30], "little") + 1
            return "webp", w, h
        return None, None, None
    if b[:2] == b"\xff\xd8":
        size = _jpeg_size(b)
        if size:
            return "jpeg", size[0], size[1]
    return None, None, None


@F.pandas_udf(HEADER_TYPE)
def header_udf(content: pd.Series) -> pd.DataFrame:
    rows = [image_header(b) for b in content]
    out = pd.DataFrame(rows, columns=["format", "width", "height"])
    out["width"] = out["width"].astype("Int32")
    out["height"] = out["height"].astype("Int32")
    return out


def image_metadata(snapshots: DataFrame) -> DataFrame:
    """``(snap_id, url, format, width, height)`` for every snapshot with content."""
    rows = snapshots.filter(F.col("content").isNotNull()).select("snap_id", "url", "content")
    return rows.select("snap_id", "url", header_udf("content").alias("h")).select(
        "snap_id", "url", "h.format", "h.width", "h.height"
    )


def in_bounds(lo=(100, 100), hi=(4000, 4000)) -> Column:
    return (
        F.col("width").isNotNull() & F.col("height").isNotNull()
        & F.col("width").between(lo[0], hi[0]) & F.col("height").between(lo[1], hi[1])
    )


def resolution_filter(meta: DataFrame, lo=(100, 100), hi=(4000, 4000)) -> DataFrame:
    """Images whose width and height both lie within the inclusive bounds."""
    return meta.filter(in_bounds(lo, hi))


def extension(fmt: Column) -> Column:
    """File extension of a detected format: lower case, 'jpeg' for JPEG, 'webp' kept."""
    return F.lower(fmt)


def asset_name(url: Column, fmt: Column) -> Column:
    """Decoded stem of the URL's last path segment plus the format's extension."""
    seg = decode_path_style(last_segment(url))
    stem = F.regexp_replace(seg, r"\.[^.]*$", "")
    return F.concat(stem, F.lit("."), extension(fmt))


def _hash_int(seed: str, key: Column, digits: int) -> Column:
    return F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(seed), key.cast("string"))), 1, digits), 16, 10).cast("bigint")


def exact_split(rows: DataFrame, key: str, p: float, seed: str,
                names: tuple[str, str] = ("train", "val")) -> DataFrame:
    """Add ``split``: exactly ``floor(n * p)`` rows get the first name.

    Rows are ordered by the MD5 of ``seed:key`` (ties by key), so the choice
    depends only on the seed and the rows.  Bucket sizes over the first four
    hex digits locate the cut; only the straddling bucket is ranked.
    """
    p = float(p)
    keyed = rows.withColumn("_b", _hash_int(seed, F.col(key), 4)).withColumn(
        "_h", _hash_int(seed, F.col(key), 8)
    )
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_nb"))
    # At most 65,536 rows: a bounded table, ranked in one window.
    whole = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.select(
        "_b", "_nb",
        (F.sum("_nb").over(upto) - F.col("_nb")).alias("_before"),
        F.floor(F.sum("_nb").over(whole).cast("double") * F.lit(p)).cast("bigint").alias("_k"),
    )
    joined = keyed.join(F.broadcast(sizes), "_b")
    straddles = (F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_nb") > F.col("_k"))
    whole_bucket = F.when(F.col("_before") + F.col("_nb") <= F.col("_k"), F.lit(names[0])).otherwise(
        F.lit(names[1])
    )
    decided = joined.filter(~straddles).withColumn("split", whole_bucket)
    # Only rows of the one straddling bucket are ranked.
    in_bucket = Window.partitionBy("_b").orderBy("_h", key)
    cut = (
        joined.filter(straddles)
        .withColumn("_r", F.row_number().over(in_bucket))
        .withColumn("split", F.when(F.col("_before") + F.col("_r") <= F.col("_k"), F.lit(names[0]))
                    .otherwise(F.lit(names[1])))
        .drop("_r")
    )
    return decided.unionByName(cut).drop("_b", "_h", "_nb", "_before", "_k")
