"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Each sentence is a chain with one label per word: plain or toxic.  The labelled
words to learn from come from labelled documents: a word is toxic where it
stands in a toxic document and it, or how it begins, occurs far more often in
those than elsewhere.  Forward-backward marginals give a probability per word; a
document's score follows from how many of its words are toxic, and its spans are
the words tagged toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.words import ALPHANUMERIC, text_slices, word_hashes, word_spans

# Labelled documents to learn from, at most, and passes over their sentences.
TRAINING_TEXTS, PASSES = 4_000, 60
# Sentences without a toxic word that training uses for each one with such a word.
PLAIN_SENTENCES = 2
# Bytes that make up the beginning of a word, which its inflected forms share.
BEGINNING = 6
SLOTS = 1 << 20
# Log-odds from which a word counts towards a document's score.
LEAST_ODDS = -2.0
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[10, 33, 46, 63]] = True  # line break ! . ?


@dataclass
class Words:
    """The words of a slice of texts, and where each sentence and text begins among them."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    beginnings: np.ndarray
    sentences: np.ndarray


def _read(texts: pa.Array) -> Iterator[Words]:
    for row, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
        stops = np.concatenate([[0], np.cumsum(_ENDS[data])])
        begins = np.ones(len(starts), dtype=bool)
        begins[1:] = stops[starts[1:]] > stops[ends[:-1]]
        begins[first[:-1][first[:-1] < len(starts)]] = True
        hashes, beginnings = (word_hashes(data, starts, e) for e in (ends, np.minimum(ends, starts + BEGINNING)))
        yield Words(row, data, offsets, starts, ends, first, hashes, beginnings, np.flatnonzero(begins))


def _grid(sentences: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sentences by falling length, their lengths, and how many last beyond each step."""
    lengths = np.diff(np.append(sentences, n))
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    return sentences[order], lengths, np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")


def _marginals(emission: np.ndarray, moves: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of each word being toxic: forward, backward, and both.

    With two labels, a message is one log-odds value; all sentences take each
    step of the recursion together.
    """
    ahead, back = emission.copy(), np.zeros_like(emission)
    begin, lengths, alive = _grid(sentences, len(emission))
    (t00, t01), (t10, t11) = moves
    for step in range(1, len(alive)):
        at = begin[: alive[step]] + step
        f = ahead[at - 1]
        ahead[at] += np.logaddexp(t01, f + t11) - np.logaddexp(t00, f + t10)
    for step in range(1, len(alive)):
        at = begin[: alive[step]] + lengths[: alive[step]] - 1 - step
        b = emission[at + 1] + back[at + 1]
        back[at] = np.logaddexp(t10, b + t11) - np.logaddexp(t00, b + t01)
    return ahead, back, ahead + back


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class TaggingModel:
    """Weights for a word itself, its beginning and its neighbours, and for label changes."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    own: np.ndarray = field(default_factory=lambda: np.zeros(1))
    stem: np.ndarray = field(default_factory=lambda: np.zeros(1))
    before: np.ndarray = field(default_factory=lambda: np.zeros(1))
    after: np.ndarray = field(default_factory=lambda: np.zeros(1))
    bias: float = -4.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    base: float = 0.0
    slopes: tuple[float, float] = (0.0, 0.0)

    def __post_init__(self) -> None:
        self.taken = np.zeros(SLOTS, dtype=bool)  # most unknown words need no search
        self.taken[(self.keys % np.uint64(SLOTS)).astype(np.int64)] = True

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Places of known words in the weights, whose keys ascend; 0 for others."""
        out = np.zeros(len(hashes), dtype=np.int64)
        maybe = np.flatnonzero(self.taken[(hashes % np.uint64(SLOTS)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[found] == hashes[maybe], found, 0)
        return out

    def emission(self, ids: np.ndarray, stems: np.ndarray, sentences: np.ndarray) -> np.ndarray:
        left, right = np.roll(ids, 1), np.roll(ids, -1)
        left[sentences] = 0
        right[sentences[1:] - 1] = 0
        right[-1:] = 0
        return self.bias + self.own[ids] + self.stem[stems] + self.before[left] + self.after[right]

    def word_odds(self, words: Words) -> np.ndarray:
        """Log-odds of each word being toxic."""
        emission = self.emission(self.ids(words.hashes), self.ids(words.beginnings), words.sentences)
        return _marginals(emission, self.moves, words.sentences)[2]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text being toxic; one without words has no toxic word."""
        out = np.zeros((2, len(texts)))
        for words in _read(texts):
            out[:, words.row : words.row + len(words.first) - 1] = _toxic_words(self.word_odds(words), words.first)
        return _sigmoid(self.base + np.array(self.slopes) @ out)


def _toxic_words(odds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the logarithm of one more than its expected number of toxic words, and their share of all words."""
    likely = np.concatenate([[0.0], np.cumsum(np.where(odds > LEAST_ODDS, _sigmoid(odds), 0.0))])
    count = likely[first[1:]] - likely[first[:-1]]
    return np.stack([np.log1p(count), np.minimum(1.0, 20 * count / np.maximum(1, np.diff(first)))])


def _learn_labels(hashes: np.ndarray, text_of: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words seen in several texts, and those of them that mark toxic texts."""
    pairs = np.unique(np.stack([hashes, text_of.astype(np.uint64)]), axis=1)
    keys, at = np.unique(pairs[0], return_inverse=True)
    side = toxic[pairs[1].astype(np.int64)]
    bad, good = np.bincount(at, side, len(keys)), np.bincount(at, 1 - side, len(keys))
    share_bad, share_good = (bad + 0.5) / (toxic.sum() + 1), (good + 0.5) / ((1 - toxic).sum() + 1)
    marks = (bad >= max(3, 0.02 * toxic.sum())) & (share_bad > 5 * share_good)
    kept = bad + good >= 5
    return keys[kept | marks], keys[marks]


def fit(texts: pa.Array, labels: np.ndarray, share: float) -> TaggingModel:
    """Fit the field to 0/1-labelled texts, of which ``share`` are 1 among the texts to score.

    Without a word that marks toxic texts, every text scores about ``share``.
    """
    labels = labels.astype(float)
    share = min(max(share, 1e-3), 1 - 1e-3)
    unknown = TaggingModel(base=float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return unknown
    parts = list(_read(texts))
    sizes = np.cumsum([0] + [len(x.hashes) for x in parts])
    hashes, beginnings = (np.concatenate([getattr(x, name) for x in parts]) for name in ("hashes", "beginnings"))
    text_of = np.repeat(np.arange(len(texts)), np.concatenate([np.diff(x.first) for x in parts]))
    sentences = np.concatenate([x.sentences + at for x, at in zip(parts, sizes)])
    first = np.searchsorted(text_of, np.arange(len(texts) + 1))
    known, marks = _learn_labels(hashes, text_of, labels)
    known_stems, stem_marks = _learn_labels(beginnings, text_of, labels)
    if not len(marks) + len(stem_marks):
        return unknown
    truth = (np.isin(hashes, marks) | np.isin(beginnings, stem_marks)) & (labels[text_of] == 1)

    lengths = np.diff(np.append(sentences, len(hashes)))
    has = np.add.reduceat(truth, sentences) > 0
    plain = np.flatnonzero(~has)
    plain = plain[:: max(1, len(plain) // max(1, PLAIN_SENTENCES * has.sum()))]
    chosen = np.sort(np.concatenate([np.flatnonzero(has), plain]))
    words = np.concatenate([np.arange(sentences[i], sentences[i] + lengths[i]) for i in chosen])
    begins = np.concatenate([[0], np.cumsum(lengths[chosen])[:-1]])
    y = truth[words].astype(float)

    keys = np.concatenate([np.zeros(1, np.uint64), np.union1d(known, known_stems)])
    # Words that share a slot: those that mark toxic texts come first.
    weight = np.isin(keys, np.concatenate([marks, stem_marks])).astype(float)
    model = TaggingModel(keys, weight, *(np.zeros(len(keys)) for _ in range(3)))
    ids, stems = model.ids(hashes[words]), model.ids(beginnings[words])
    left, right = np.roll(ids, 1), np.roll(ids, -1)
    left[begins] = 0
    right[np.append(begins[1:], len(ids)) - 1] = 0
    inner = np.ones(len(ids), dtype=bool)
    inner[begins] = False
    at = np.flatnonzero(inner)
    seen = np.stack([np.bincount((2 * y[at - 1] + y[at]).astype(int), minlength=4)]).reshape(2, 2)
    size = len(keys)
    speed = {k: np.zeros(1) for k in ("own", "stem", "before", "after", "moves", "bias")}
    for _ in range(PASSES):
        ahead, back, odds = _marginals(model.emission(ids, stems, begins), model.moves, begins)
        error = y - _sigmoid(odds)
        into = model.emission(ids, stems, begins)[at] + back[at]
        joint = np.stack([model.moves[i, j] + i * ahead[at - 1] + j * into for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(0))
        slopes = {
            "own": np.bincount(ids, error, size) - 0.1 * model.own,
            "stem": np.bincount(stems, error, size) - 0.1 * model.stem,
            "before": np.bincount(left, error, size) - 2.0 * model.before,
            "after": np.bincount(right, error, size) - 2.0 * model.after,
            "moves": (seen - (joint / joint.sum(0)).sum(1).reshape(2, 2)) - 0.1 * model.moves,
            "bias": np.array([error.sum()]),
        }
        for name, slope in slopes.items():  # steps scaled by each weight's past slopes
            speed[name] = speed[name] + slope**2
            step = 0.7 * slope / np.sqrt(speed[name] + 1e-8)
            setattr(model, name, getattr(model, name) + (float(step[0]) if name == "bias" else step))
        for name in ("own", "stem", "before", "after"):
            getattr(model, name)[0] = 0.0  # unknown words rest on the bias
    model.__post_init__()

    found = np.concatenate([_toxic_words(model.word_odds(x), x.first) for x in parts], axis=1)
    weights = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    point = np.zeros(3)
    design = np.concatenate([np.ones((1, len(texts))), found])
    for _ in range(25):  # Newton steps of a logistic fit, held back a little
        p = _sigmoid(point @ design)
        curve = (design * (weights * p * (1 - p))) @ design.T + 0.05 * np.eye(3)
        point = point + np.linalg.solve(curve, design @ (weights * (labels - p)) - 0.05 * point)
    model.base, model.slopes = float(point[0]), (float(point[1]), float(point[2]))
    return model


def train(sample: DataFrame, share: float) -> TaggingModel:
    """Fit a model to the bounded table ``sample(text, label)``."""
    rows = sample.toPandas().sort_values(["label", "text"]).reset_index(drop=True)
    return fit(pa.array(rows["text"], pa.string()), rows["label"].to_numpy(), share)


def toxicity_score(model: TaggingModel, text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without toxic words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def toxic_spans(model: TaggingModel, text: Column) -> Column:
    """Toxic words of a text as ``array<struct<start, end, probability>>``, in code points, end exclusive."""

    @F.arrow_udf("array<struct<start:int,end:int,probability:double>>")
    def spans(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for words in _read(texts):
            odds = model.word_odds(words)
            letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            for w in np.flatnonzero(odds > 0):
                i = int(np.searchsorted(words.first, w, side="right")) - 1
                zero = letters[words.offsets[i]]
                out[words.row + i].append(
                    {"start": int(letters[words.starts[w]] - zero), "end": int(letters[words.ends[w]] - zero), "probability": float(_sigmoid(odds[w]))}
                )
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))

    return spans(text)
