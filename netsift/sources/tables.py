"""Declared schemas of the stored crawl tables, and a reader for them.

Every table is read with its schema declared, so that a scan never infers
types and column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BinaryType()
TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One line of a crawl's URL index; offsets and lengths are still text.
    "archive_files": _schema(
        ("filename", T.StringType()), ("start", T.LongType()), ("content", T.BinaryType()),
    ),
    "crawl_index": _schema(
        ("seq", L), ("crawl", S), ("url", S), ("timestamp", S), ("status", S),
        ("mime", S), ("filename", S), ("offset", S), ("length", S),
    ),
    # One stored fetch of a URL.
    "snapshots": _schema(
        ("snap_id", L), ("url", S), ("fetched_at", TS), ("status", I),
        ("content_type", S), ("html", S), ("content", B),
    ),
    # One stored wiki API call with its raw JSON text.
    "wiki_responses": _schema(
        ("resp_id", L), ("api", S), ("lang", S), ("name", S), ("fetched_at", TS), ("response", S),
    ),
    # One decoded page of a fetched PDF.
    "pdf_pages": _schema(
        ("doc_url", S), ("page_no", I), ("text", S),
        ("ocr_texts", T.ArrayType(S)), ("decode_error", S),
    ),
    # One video downloader sidecar.
    "video_info": _schema(
        ("id", S), ("title", S), ("timestamp", L), ("duration", D), ("upload_date", S),
        ("webpage_url", S), ("url", S), ("ext", S), ("like_count", L),
        ("formats", T.ArrayType(_schema(
            ("format_id", S), ("url", S), ("ext", S), ("width", I), ("height", I), ("filesize", L),
        ))),
        ("thumbnails", T.ArrayType(_schema(("id", S), ("url", S)))),
    ),
    # One catalogue card of a listing page.
    "movie_cards": _schema(
        ("item_id", L), ("list_url", S), ("pos", I), ("title", S), ("meta", S), ("cast", S),
    ),
    # A user's pick of a catalogue card.
    "user_items": _schema(("user_id", L), ("item_id", L), ("added_at", TS)),
    # One stored friends-API call.
    "friend_lists": _schema(("user_ref", S), ("fetched_at", TS), ("response", S)),
    # One ranked search result.
    "search_results": _schema(
        ("query_id", L), ("grp", S), ("query", S), ("rank", I), ("url", S), ("searched_at", TS),
    ),
    "stations": _schema(("name", S), ("lat", D), ("lon", D), ("line", S)),
    "terms": _schema(("term", S), ("listing_url", S)),
    "lexicon": _schema(("form", S), ("lemma", S), ("pos", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """The path of a stored table for the file stream source.

    The stream source takes a folder or a glob, not a single file, so the
    table is named as a one-choice glob; it matches the table whether it is
    stored as one Parquet file or as a folder of them.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"
