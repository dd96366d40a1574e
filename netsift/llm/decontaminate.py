"""Find documents that hold benchmark items, edited ones included.

However an item is edited, some short stretches of its characters stay intact.
Documents are searched for all stretches of every item.  Where enough of an
item's stretches stand at about the places that they have in the item, an exact
edit distance between the whole item and the text there decides.  How many are
enough follows from the share of characters that may be edited and the share of
such items to be found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.session import materialize, small_batches

# Share of an item's characters that may be edited.
EDITED = 0.2
# Share of the items with that many characters edited, at random places, that the search must find.
RECALL = 0.99
# Bytes of a stretch, by the least length of the items that it serves.
STRETCHES = ((80, 9), (40, 6), (4, 4), (3, 3), (2, 2), (1, 1))
# Edits between two intact stretches move the second by so many bytes at most.
DRIFT = 6
# Items sought in one pass over the documents, and bytes of text searched at once.
ITEMS_AT_ONCE, TEXT_AT_ONCE = 2_000, 1 << 20
# Up to so many leaking texts (16 MB of hashes), the hashes are broadcast and texts don't cross a shuffle.
BROADCAST_LEAKS = 2_000_000
_FILTER_BITS = 22
_APART = b"\xff"  # never occurs in UTF-8


def plain(text: str) -> str:
    """Lower case with every run of white space as one space: the form in which edits count."""
    return " ".join(text.lower().split())


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any stretch of ``text``, and where that stretch ends.

    Bit ``i`` of the column vectors stands for the item's first ``i + 1``
    characters, so one step per character of the text updates all of them.
    """
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        same = where.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(level | up)), up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~((same | down) | rise)), rise & (same | down)
        if distance < best:
            best, end = distance, at
    return best, end


@lru_cache(maxsize=4096)
def enough(length: int, width: int) -> int:
    """Intact stretches that all but ``1 - RECALL`` of items of ``length`` characters keep after the most edits."""
    random = np.random.default_rng(length)
    edited = random.random((1000, length)).argsort(axis=1) < int(EDITED * length)
    before = np.pad(edited.cumsum(axis=1), ((0, 0), (1, 0)))
    intact = (before[:, width:] == before[:, :-width]).sum(axis=1)
    return max(1, int(np.quantile(intact, 1 - RECALL, method="lower")))


def _stretches(data: bytes, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from every byte of ``data`` on; the last 16 bytes begin none."""
    count = len(data) - 16
    first = np.ndarray((count,), "<u8", data, 0, (1,))
    if width < 8:
        first = first << np.uint64(64 - 8 * width)
    key = first * np.uint64(0x9E3779B97F4A7C15)
    if width > 8:
        last = np.ndarray((count,), "<u8", data, width - 8, (1,))
        key = (key ^ (key >> np.uint64(29))) + last * np.uint64(0xC2B2AE3D27D4EB4F)
    return key * np.uint64(0xD6E8FEB86659FD93)


def _quads(text: str) -> set[str]:
    return set(map("".join, zip(text, text[1:], text[2:], text[3:])))


class _Index:
    """The stretches of one width of some items: their hashes in order, with item and place."""

    def __init__(self, width: int, items: list[tuple[int, bytes]]) -> None:
        self.width = width
        keys, item, offset = [], [], []
        for i, data in items:
            found, at = np.unique(_stretches(data + _APART * 16, width)[: len(data) - width + 1], return_index=True)
            keys.append(found)
            item.append(np.full(len(found), i))
            offset.append(at)
        self.keys, self.item, self.offset = (np.concatenate(x) for x in (keys, item, offset))
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.item, self.offset = self.keys[order], self.item[order], self.offset[order]
        self.known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.known[self._short(self.keys)] = True

    @staticmethod
    def _short(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def hits(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(place in data, item, place in the item)`` of every stretch of an item."""
        keys = _stretches(data, self.width)
        at = np.flatnonzero(self.known[self._short(keys)])
        keys = keys[at]
        low = np.searchsorted(self.keys, keys, "left")
        count = np.searchsorted(self.keys, keys, "right") - low
        hit = np.repeat(np.arange(len(keys)), count)
        place = low[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
        return at[hit], self.item[place], self.offset[place]


class Items:
    """Benchmark items with all their stretches."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids, self.texts = ids, [plain(x) for x in texts]
        data = [x.encode("utf-8", "replace") for x in self.texts]
        self.sizes = [len(x) for x in data]
        self.enough = np.ones(len(ids), dtype=np.int64)
        # Stretches of four characters rule most places out before the slower edit distance.
        self.quads = [_quads(x) for x in self.texts]
        self.enough_quads = [enough(len(x), 4) * len(q) // (len(x) - 3) if len(x) >= 40 else 0 for x, q in zip(self.texts, self.quads)]
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for i, x in enumerate(data):
            if any(c.isalnum() for c in self.texts[i]):
                width = next(w for least, w in STRETCHES if len(x) >= least)
                groups.setdefault(width, []).append((i, x))
        self.indexes = [_Index(width, items) for width, items in groups.items()]
        for index in self.indexes:
            distinct = np.bincount(index.item, minlength=len(ids))
            for i, _ in groups[index.width]:
                # An item that repeats itself has fewer stretches to keep.
                all_of_it = self.sizes[i] - index.width + 1
                length = max(len(self.texts[i]), index.width)
                self.enough[i] = max(1, enough(length, index.width) * distinct[i] // all_of_it)

    def candidates(self, data: bytes, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, least and greatest byte where the item would begin)`` with enough intact stretches."""
        for index in self.indexes:
            at, item, offset = index.hits(data)
            if not len(at):
                continue
            text, begin = np.searchsorted(starts, at, side="right") - 1, at - offset
            order = np.lexsort((begin, text * len(self.ids) + item))
            text, item, begin = text[order], item[order], begin[order]
            fresh = np.ones(len(text), dtype=bool)
            fresh[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > begin[:-1] + DRIFT)
            first = np.flatnonzero(fresh)
            last = np.append(first[1:], len(text)) - 1
            keep = last - first + 1 >= self.enough[item[first]]
            first, last = first[keep], last[keep]
            yield from zip(text[first].tolist(), item[first].tolist(), begin[first].tolist(), begin[last].tolist())

    def _search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        starts = np.cumsum([0] + [len(x) + 1 for x in texts])
        data = _APART.join(texts) + _APART * 17
        best: dict[tuple[int, int], int] = {}
        for text, item, least, greatest in self.candidates(data, starts):
            wanted = self.texts[item]
            most = int(EDITED * len(wanted))
            spare = most if texts[text].isascii() else 4 * most  # bytes that edits can have added
            left, right = max(starts[text], least - spare), min(starts[text + 1] - 1, greatest + self.sizes[item] + spare)
            around = data[left:right].decode("utf-8", "ignore")
            if len(self.quads[item] & _quads(around)) < self.enough_quads[item]:
                continue
            distance = closest(wanted, around)[0]
            if distance <= min(most, best.get((text, item), most)):
                best[text, item] = distance
        for (text, item), distance in best.items():
            yield text, self.ids[item], distance, len(self.texts[item])

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """``(row, item id, edits, item length)`` of each item that a text holds, at its closest place."""
        held, size, row = [], 0, 0
        for i, text in enumerate(texts):
            held.append(plain(text.as_py() or "").encode("utf-8", "replace"))
            size += len(held[-1])
            if size >= TEXT_AT_ONCE or i + 1 == len(texts):
                yield from ((row + text, *found) for text, *found in self._search(held))
                held, size, row = [], 0, i + 1


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits, similarity)`` for every item of ``benchmark(item_id, text)`` in a document.

    Case and the amount of white space do not count as edits; at most a fifth
    of an item's characters may be edited.  Null, empty and wordless items match
    nothing, nor do such texts.  Items are taken in blocks of bounded size, each
    sought in all documents.
    """
    small_batches(docs.sparkSession)
    schema = "doc_id long, item_id long, edits int, similarity double"
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    found = docs.sparkSession.createDataFrame([], schema)
    block: list = []

    def search(rows: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(Items([r.item_id for r in rows], [r.text for r in rows]))

        def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(shared.value.matches(batch.column("text")))
                ids = batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([h[1] for h in hits], pa.int64()), pa.array([h[2] for h in hits], pa.int32()),
                     pa.array([1 - h[2] / h[3] for h in hits], pa.float64())],
                    ["doc_id", "item_id", "edits", "similarity"],
                )

        return docs.select("doc_id", "text").mapInArrow(matches, schema)

    for row in items.orderBy("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            found, block = found.unionByName(search(block)), []
    return found.unionByName(search(block)) if block else found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item.

    What a row holds is told from its text, so null and shared ids change nothing.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = materialize(benchmark_matches(texts, benchmark).select(F.col("doc_id").alias("leaking_text")).distinct(), "leaking-texts")
    if leaks.count() <= BROADCAST_LEAKS:
        leaks = F.broadcast(leaks)
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leaking_text"], "left_anti").select(docs.columns)
