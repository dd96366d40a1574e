"""Encode texts into byte-level BPE token ids as a stream, and decode ids back into text.

Merging a stretch of bytes can change tokens to its left when more bytes
follow, but only so far: each change further left needs a merge of a later rank
whose right part begins with what the last one changed.  The longest such chain
in the merge list bounds the lookahead.  The encoder holds a window a little
longer than that, emits the tokens that no further byte can change, and moves
on, so its memory does not depend on the length of the text.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from netsift.session import small_batches

# Where the vocabulary's split rule cuts: contractions, letters, numbers, others, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same cuts in texts of ASCII only, for which the standard library's faster engine does.
ASCII_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
# Words whose ids a task remembers, and ids that it decodes at a time.
REMEMBERED, DECODED_AT_ONCE = 500_000, 1 << 16
# Characters whose words are held and looked up together.
CUT_AT_ONCE = 1 << 20


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a visible character: itself, or the next one from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end that settle it, whatever follows them."""
    reach: dict[bytes, int] = {}  # by how the changed stretch begins: how far left later merges carry it
    furthest = longest = 0
    for left, right in reversed(merges):
        here = len(left) + reach.get(left, 0)
        furthest, longest = max(furthest, here), max(longest, len(left) + len(right))
        for end in range(1, len(right) + 1):
            if reach.get(right[:end], 0) < here:
                reach[right[:end]] = here
    return furthest + longest


class _Words(dict):
    """Ids of each word as packed numbers, worked out when a word first comes up."""

    def __init__(self, bpe: ByteBPE) -> None:
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        long = len(word) > 64
        ids = self.bpe.stretch(word.encode()) if long else self.bpe._merge(word.encode())
        packed = np.fromiter(ids, self.bpe.sequence_type).tobytes()
        if not long:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed


class ByteBPE:
    """The vocabulary and merges of a tokenizer file's JSON text."""

    def __init__(self, definition: str) -> None:
        file = json.loads(definition)
        byte_of = _byte_of_letter()
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        vocabulary = {as_bytes(token): i for token, i in file["model"]["vocab"].items() if all(c in byte_of for c in token)}
        added = {x["content"]: x["id"] for x in file["added_tokens"]}
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else x for x in file["model"]["merges"]]
        merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        self.single = [vocabulary[bytes([b])] for b in range(256)]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.bytes_of = {i: token for token, i in vocabulary.items()} | {i: text.encode() for text, i in added.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.added = added
        unused = max(self.bytes_of) + 1
        # What ends a text, what fills its last sequence, and the bytes of an id in a sequence.
        self.end, self.padding = added.get(END_OF_TEXT, unused), unused + 1
        self.sequence_type = np.dtype("<u2" if self.padding < 1 << 16 else "<u4")
        self._added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self._split, self._ascii_split = regex.compile(SPLIT), re.compile(ASCII_SPLIT, re.ASCII)
        self._words = _Words(self)
        pair_keys = np.array([(x << 32) | y for x, y in self.ranks], np.int64)
        self._order = np.argsort(pair_keys).astype(np.int32)
        self._pair_keys, self._merged = pair_keys[self._order], np.array(self.merged, np.int64)

    def _merge(self, data: bytes) -> list[int]:
        """Apply the merges to a stretch of bytes, the earliest rank first, then from the left."""
        ids = [self.single[b] for b in data]
        ranks, merged = self.ranks, self.merged
        if len(ids) < 40:
            last = len(merged)
            held = [ranks.get(pair, last) for pair in zip(ids, ids[1:])]
            while held and (best := min(held)) < last:
                i = held.index(best)
                ids[i : i + 2] = [merged[best]]
                del held[i]
                if i:
                    held[i - 1] = ranks.get((ids[i - 1], ids[i]), last)
                if i < len(held):
                    held[i] = ranks.get((ids[i], ids[i + 1]), last)
            return ids
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapify(waiting)
        while waiting:
            _, i, pair = heappop(waiting)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = merged[ranks[pair]], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (ids[x], ids[y]) in ranks:
                    heappush(waiting, (ranks[ids[x], ids[y]], x, (ids[x], ids[y])))
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge; beyond all ranks if there is none or an id is negative."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._order) - 1)
        return np.where((self._pair_keys[at] == keys) & (left >= 0) & (right >= 0), self._order[at], len(self._order))

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of many short words at once: each round applies one merge to every word."""
        learnt: dict[str, bytes] = {}
        words = sorted(words, key=len)
        for start in range(0, len(words) if self.ranks else 0, 4096):
            some = words[start : start + 4096]
            data = list(map(str.encode, some))
            sizes = np.fromiter(map(len, data), np.int64, len(data))
            width = int(sizes.max()) + 1
            ids = np.full((len(some), width), -1, np.int64)
            ids[np.arange(width) < sizes[:, None]] = np.array(self.single)[np.frombuffer(b"".join(data), np.uint8)]
            ranks = self._ranks(ids[:, :-1], ids[:, 1:])
            row, place = np.arange(len(some)), np.arange(width - 1)
            while True:
                at = ranks[row].argmin(1)
                best = ranks[row, at]
                going = best < len(self._order)
                row, at, best = row[going], at[going], best[going]
                if not len(row):
                    break
                # What stands right of the merged pair moves one place to the left.
                behind = place >= at[:, None] + 1
                now, held = ids[row], ranks[row]
                now[:, :-1] = np.where(behind, now[:, 1:], now[:, :-1])
                held[:, :-1] = np.where(behind[:, :-1], held[:, 1:], held[:, :-1])
                each = np.arange(len(row))
                now[each, at] = self._merged[best]
                held[each, at] = self._ranks(now[each, at], now[each, at + 1])
                left = at > 0
                held[each[left], at[left] - 1] = self._ranks(now[each[left], at[left] - 1], now[each[left], at[left]])
                ids[row], ranks[row] = now, held
            packed, size = ids.astype(self.sequence_type).tobytes(), self.sequence_type.itemsize
            starts = np.arange(len(some)) * width * size
            ends = starts + (ids >= 0).sum(1) * size
            learnt.update(zip(some, map(packed.__getitem__, map(slice, starts.tolist(), ends.tolist()))))
        return learnt

    def stretch(self, data: bytes) -> Iterator[int]:
        """Ids of one unsplit stretch of bytes, emitted as soon as they are settled."""
        at, window = 0, 3 * self.lookahead
        while len(data) - at > window:
            end = at
            settled = at + window - self.lookahead
            for i in self._merge(data[at : at + window]):
                if end + len(self.bytes_of[i]) > settled:
                    break
                end += len(self.bytes_of[i])
                yield i
            at = end
        yield from self._merge(data[at:])

    def packed(self, text: str) -> bytes:
        """Ids of a text as numbers of ``sequence_type``; the strings of added tokens become those tokens."""
        parts, at = [], 0
        for found in self._added.finditer(text) if self._added else ():
            parts += [self._packed(text[at : found.start()]), np.array([self.added[found[0]]], self.sequence_type).tobytes()]
            at = found.end()
        return b"".join([*parts, self._packed(text[at:])]) if at else self._packed(text)

    def _cut(self, text: str) -> list[str]:
        return (self._ascii_split if text.isascii() else self._split).findall(text)

    def _packed(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, self._cut(text)))

    def packed_all(self, texts: list[str]) -> Iterator[bytes]:
        """``packed`` of every text, with the new words of about a million characters learnt together."""
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) <= CUT_AT_ONCE):
                size += len(texts[end])
                end += 1
            found: list[bytes | None] = []
            waiting, new = {}, set()
            for i, text in enumerate(texts[at:end]):
                found.append(None)
                if self._added and self._added.search(text):
                    found[i] = self.packed(text)
                    continue
                words = self._cut(text)
                parts = list(map(self._words.get, words))
                try:
                    found[i] = b"".join(parts)
                except TypeError:
                    unknown = {at: words[at] for at, part in enumerate(parts) if part is None}
                    waiting[i] = parts, unknown
                    new.update(unknown.values())
            learnt = self._learn([word for word in new if len(word) <= 64])
            if len(self._words) + len(learnt) <= REMEMBERED:  # frequent words come early and stay
                self._words.update(learnt)
            for i, (parts, unknown) in waiting.items():
                for place, word in unknown.items():
                    parts[place] = learnt[word] if word in learnt else self._words[word]
                found[i] = b"".join(parts)
            yield from found
            at = end

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return np.frombuffer(self.packed(text), self.sequence_type).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ids: a state machine turns bytes into characters, also where one spans tokens."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids, out = list(ids), []
        for at in range(0, len(ids), DECODED_AT_ONCE):
            out.append(machine.decode(b"".join(map(self.bytes_of.__getitem__, ids[at : at + DECODED_AT_ONCE]))))
        return "".join(out) + machine.decode(b"", final=True)


_tokenizers: dict[int, ByteBPE] = {}


def _tokenizer(definition: str) -> ByteBPE:
    """The tokenizer of a file's text; it stays in this worker for its later tasks."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = ByteBPE(definition)
    return _tokenizers[key]


def with_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every row of ``docs(doc_id, text)``.

    ``ids`` are the token ids and ``decoded`` is the text they stand for.  A
    null or empty text has no ids.  The tokenizer file is read once, here.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            for at in range(0, max(1, len(batch)), 256):
                part = batch.slice(at, 256)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [np.frombuffer(x, bpe.sequence_type).tolist() for x in bpe.packed_all(texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def token_sequences(docs: DataFrame, tokenizer_path: str, length: int) -> DataFrame:
    """``(doc_id, part, tokens)``: each text's token ids and an end id, cut to ``length`` ids, the last part padded.

    ``tokens`` holds the ids as little-endian numbers of ``ByteBPE.sequence_type``:
    two bytes each, or four for a vocabulary that needs them.  A null or empty text is one
    sequence that holds the end id only.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        width = length * bpe.sequence_type.itemsize
        end = np.array([bpe.end], bpe.sequence_type).tobytes()
        filling = np.full(length, bpe.padding, bpe.sequence_type).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                docs, texts = (batch.slice(at, 256).column(x).to_pylist() for x in ("doc_id", "text"))
                for doc, ids in zip(docs, bpe.packed_all([text or "" for text in texts])):
                    ids += end
                    ids += filling[: -len(ids) % width]
                    rows += [(doc, i, ids[i * width : (i + 1) * width]) for i in range(len(ids) // width)]
                doc_ids, parts, tokens = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(tokens, pa.binary())], ["doc_id", "part", "tokens"]
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, part int, tokens binary")
