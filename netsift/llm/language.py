"""Identify languages by cross-parsing entropy.

A suffix automaton of sample text per language accepts exactly the strings that
occur in the sample.  A text is cut, from left to right, into the longest such
strings; the language that needs the fewest phrases per character wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Texts and characters of each language to learn from, at most.
TRAINING_TEXTS, TRAINING_CHARS = 60, 12_000
# Symbols: a gap between words, a letter of no sample, frequent letters, then shared ones; the last is padding.
GAP, UNKNOWN, OWN, SHARED = 0, 1, 62, 31
SYMBOLS = 2 + OWN + SHARED + 1
# Texts are parsed in pieces of this many symbols, all pieces at once.
PIECE = 128
SLICE_CHARS = 1 << 20
_NEW_PHRASE = np.int32(1 << 30)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of every state; a path from state 0 spells each substring."""
    moves, link, length, last = [{}], [-1], [0], 0
    for s in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = state
            p = link[p]
        if p >= 0:
            q = moves[p][s]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = copy
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = copy
                    p = link[p]
        last = state
    return moves


def _table(moves: list[dict[int, int]]) -> np.ndarray:
    """Next state by state and symbol; where a phrase cannot go on, the state after a new one begins."""
    table = np.empty((len(moves), SYMBOLS), dtype=np.int32)
    fresh = np.zeros(SYMBOLS, dtype=np.int32)
    for s, state in moves[0].items():
        fresh[s] = state
    table[:] = fresh | _NEW_PHRASE
    for state, steps in enumerate(moves):
        for s, to in steps.items():
            table[state, s] = to
    table[:, -1] = np.arange(len(moves))
    return table.ravel()


@dataclass
class LanguageModel:
    languages: list[str]
    symbol_of: np.ndarray
    tables: list[np.ndarray]

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Symbols of a text with every run of other characters than letters as one gap."""
        out = self.symbol_of[code_points]
        return out[(out != GAP) | np.concatenate([[True], out[:-1] != GAP])] if len(out) else out

    def phrases(self, pieces: np.ndarray) -> np.ndarray:
        """Phrases of every piece (a row of symbols) by language."""
        counts = np.empty((len(self.tables), len(pieces)), dtype=np.int64)
        columns = np.ascontiguousarray(pieces.T).astype(np.int32)
        for i, table in enumerate(self.tables):
            state, total = np.zeros(len(pieces), dtype=np.int32), np.ones(len(pieces), dtype=np.int32)
            for symbol in columns:
                step = table[state * SYMBOLS + symbol]
                total += step >> 30
                state = step & ~_NEW_PHRASE
            counts[i] = total
        return counts

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of every text and the odds-based confidence in it."""
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        rows, waiting, held = [], [], 0

        def flush() -> None:
            if not rows or not self.languages:
                return
            spans = np.array([-(-len(x) // PIECE) for x in waiting])
            pieces = np.full((spans.sum(), PIECE), SYMBOLS - 1, dtype=np.uint8)
            first = np.concatenate([[0], np.cumsum(spans)[:-1]])
            for x, at, n in zip(waiting, first, spans):
                pieces[at : at + n].reshape(-1)[: len(x)] = x
            counts = np.add.reduceat(self.phrases(pieces), first, axis=1)
            best = counts.argmin(0)
            odds = np.exp(-np.log(TRAINING_CHARS) * (counts - counts.min(0))).sum(0)
            for row, i, total in zip(rows, best, odds):
                names[row], scores[row] = self.languages[i], 1 / total

        for row, text in enumerate(texts):
            text = text.as_py()
            symbols = self.symbols(_code_points(text)) if text else ()
            if len(symbols) and (symbols != GAP).any():
                rows.append(row)
                waiting.append(symbols)
                held += len(symbols)
            if held > SLICE_CHARS:
                flush()
                rows, waiting, held = [], [], 0
        flush()
        return names, scores


def train(docs: DataFrame) -> LanguageModel:
    """Learn every language of ``docs(doc_id, text, lang)`` from a bounded sample of its texts.

    The texts are those with the least hash of their id; Spark keeps only that
    many of each language in a task before it compares them across tasks.  Each
    text gives a stretch from the beginning of each of its quarters.
    """
    by_language = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.filter("lang is not null and doc_id is not null and text rlike '\\\\p{L}'")
    ids = known.select("doc_id", "lang").withColumn("at", F.row_number().over(by_language)).filter(F.col("at") <= TRAINING_TEXTS)
    quarter = F.ceil(F.char_length("text") / 4)
    most = F.least(quarter, F.lit(10 * TRAINING_CHARS // TRAINING_TEXTS)).cast("int")
    part = F.array(*[F.substring(F.col("text"), (quarter * i + 1).cast("int"), most) for i in range(4)]).alias("text")
    rows = known.join(F.broadcast(ids.select("doc_id", "lang")), ["doc_id", "lang"]).select("lang", "doc_id", part).distinct()
    texts: dict[str, list[list[str]]] = {}
    for row in sorted(rows.collect()):
        texts.setdefault(row.lang, []).append(row.text)
    is_letter = _is_letter()
    samples = {}
    for name, parts in texts.items():
        share = TRAINING_CHARS // len(parts)
        samples[name] = np.concatenate([np.concatenate([_code_points(x)[: share // 4], [32]]) for text in parts for x in text]).astype(np.int64)
    letters = np.concatenate([x[is_letter[x]] for x in samples.values()]) if samples else np.empty(0, np.int64)
    seen, count = np.unique(letters, return_counts=True)
    seen = seen[np.argsort(-count, kind="stable")]
    symbol_of = np.where(is_letter, UNKNOWN, GAP).astype(np.uint8)
    symbol_of[seen[OWN:]] = 2 + OWN + seen[OWN:] % SHARED
    symbol_of[seen[:OWN]] = 2 + np.arange(len(seen[:OWN]))
    model = LanguageModel(sorted(samples), symbol_of, [])
    model.tables = [_table(_suffix_automaton(model.symbols(samples[x]).tolist())) for x in model.languages]
    return model


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs(doc_id, text)``.

    A null text and one without a letter are ``und`` with score 0, as is every
    text if there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        for batch in batches:
            names, scores = shared.value.identify(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
