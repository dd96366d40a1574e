"""URL column expressions: scheme stripping, host, percent-coding, path parts.

These stay JVM expressions so they run inside whole-stage code generation.
Only reference resolution needs Python (``urljoin``); it runs inside the page
pass and is also offered as a vectorised UDF for tables of links.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL scheme followed by '://'.
SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
# Plain decimal integer text.
DECIMAL = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_http(c: Column | str) -> Column:
    """The URL with a leading 'http://' or 'https://' removed."""
    return F.regexp_replace(_col(c), r"^https?://", "")


def host(c: Column | str) -> Column:
    """Authority after the scheme up to the first '/', '?' or '#', lower-cased."""
    return F.lower(F.regexp_extract(_col(c), SCHEME + r"([^/?#]*)", 1))


def url_path(c: Column | str) -> Column:
    """Path of an absolute URL: after the authority, before '?' or '#'.

    ``parse_url`` rejects URLs with spaces and keeps ``;params``; a regular
    expression takes the path exactly as written.
    """
    return F.regexp_extract(_col(c), SCHEME + r"[^/?#]*([^?#]*)", 1)


def last_segment(c: Column | str) -> Column:
    """Last '/'-separated segment of a URL's path (query and fragment removed)."""
    return F.substring_index(url_path(c), "/", -1)


def first_segment(c: Column | str) -> Column:
    """First segment of a URL's path."""
    return F.regexp_extract(url_path(c), r"^/([^/]*)", 1)


def decode_path_style(c: Column | str) -> Column:
    """Percent-decode as for a path: '+' stays, malformed escapes stay.

    Each '%XX' becomes its byte and the bytes are read as UTF-8 with invalid
    sequences turned into U+FFFD.  ``try_url_decode`` alone would turn '+'
    into a space and give null on a stray '%', so both are escaped first.
    """
    escaped = F.regexp_replace(_col(c), r"%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.regexp_replace(escaped, r"\+", "%2B")
    return F.try_url_decode(escaped)


def encode_keyword(keyword: str) -> str:
    """UTF-8 percent-encoding with upper-case hex; unreserved characters kept.

    A space becomes '%20'.  Keywords are parameters, so this runs once on the
    driver per keyword, not per row.
    """
    return quote(keyword, safe="")


def is_plain_nonneg_int(c: Column | str) -> Column:
    """True when the text is a plain decimal integer >= 0 that fits a bigint."""
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL) & (c).try_cast("bigint").isNotNull(), F.lit(False))
