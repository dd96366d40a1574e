"""Column expressions for text: Unicode-aware trimming, tokens and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, digits or '_' (Java's \w is ASCII-only).
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Runs of two or more such characters, the default token of TF-IDF vectorisers.
WORD2_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Unicode white space, as Python's str.isspace() defines it: ASCII controls
# 0x09-0x0D and 0x1C-0x1F, space, NEL, no-break space and the Unicode spaces.
WHITE_SPACE = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_EDGE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip Unicode white space at both ends (``trim`` keeps tabs and NBSP)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def tokens(c: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lower-cased word tokens in order, as an array."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0)


def normalize_name(c: Column | str) -> Column:
    """Clean a station name so that names from different sources compare equal.

    Maps 'ё'/'Ё' to 'е'/'Е' and the Latin look-alikes 'C'/'c' to Cyrillic
    'С'/'с', removes every ' (стр.)' marker (the dot matches any one
    character), then strips Unicode white space at both ends.  Mapping before
    removing also catches a marker typed with a Latin 'c', which keeps the
    cleaning idempotent.
    """
    cleaned = F.translate(_col(c), "ёЁCc", "еЕСс")
    cleaned = F.regexp_replace(cleaned, r" \(стр.\)", "")
    return ustrip(cleaned)
