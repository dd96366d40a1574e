"""Hash the words and word shingles of many texts at once.

An Arrow string column keeps its texts end to end in one buffer, so the word
hashes of a whole slice of rows come from a few numpy passes over its bytes.
Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE_VALUE = mix(_LOWER + np.uint64(1))
# Bytes that are part of a word: all but white space, or only letters and digits (0x80 and up are of letters).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for consecutive rows of about ``most`` bytes.

    A null text counts as empty.  One text longer than ``most`` is a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of all words, and the index of each text's first word."""
    inside = in_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][(offsets[:-1] < len(data)) & (offsets[:-1] > 0)]
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial in its bytes, free of its place, scrambled."""
    n = len(data)
    up = np.full(n + 1, _BASE)
    up[0] = 1
    down = np.full(n + 1, _BASE_INVERSE)
    down[0] = 1
    np.cumprod(up, out=up)
    np.cumprod(down, out=down)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def joined(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive words."""
    n = max(0, len(words) - width + 1)
    out = np.full(n, np.uint64(width))
    for i in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, sorted distinct shingle hashes)`` for every text.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    for row, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        runs = joined(words, width)
        for i in range(len(offsets) - 1):
            a, b = first[i], first[i + 1]
            if b - a >= width:
                yield row + i, np.unique(runs[a : b - width + 1])
            else:
                yield row + i, joined(words[a:b], b - a) if b > a else words[:0]
