"""Score the quality of texts with a generalised additive model with pairwise interactions.

Each feature of a text (shares of letters, capitals and symbols, repetition,
word and line lengths, ...) has a lookup table over its bins, and so have a few
pairs of features.  Training cycles over the features: each turn fits one
shallow tree to the current error along one feature and adds it to that
feature's table.  A score is then a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.words import joined, text_slices, word_hashes, word_spans
from netsift.session import small_batches

FEATURES = (
    "log_bytes", "letters", "capitals", "digits", "spaces", "stops", "symbols", "word_length",
    "short_words", "distinct_words", "distinct_shingles", "lines_per_word", "stops_per_word", "words_with_symbols",
)
BINS, PAIR_BINS, PAIRS = 24, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 60, 40, 0.15
# Labelled texts to learn from, at most: their features are all that leaves the tasks.
TRAINING_TEXTS = 20_000

_CLASS = np.full(256, 5)  # other symbols
_CLASS[128:] = 0
for _i in range(128):
    _c = chr(_i)
    if _c.isalpha():
        _CLASS[_i] = 1 if _c.isupper() else 0
    elif _c.isdigit():
        _CLASS[_i] = 2
    elif _c.isspace():
        _CLASS[_i] = 3
    elif _c in ".,;:'\"-?()":
        _CLASS[_i] = 4


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null text counts as empty, and an empty one has zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        runs = joined(hashes, 3)
        kinds = _CLASS[data]
        odd = np.concatenate([[0], np.cumsum(kinds == 5)])
        for i in range(len(offsets) - 1):
            a, b, x, y = offsets[i], offsets[i + 1], first[i], first[i + 1]
            if a == b:
                continue
            share = np.bincount(kinds[a:b], minlength=6) / (b - a)
            words = max(1, y - x)
            lengths = ends[x:y] - starts[x:y]
            shingles = runs[x : max(x, y - 2)]
            out[row + i] = (
                np.log(b - a), share[0] + share[1], share[1], share[2], share[3], share[4], share[5],
                lengths.sum() / words, (lengths < 4).sum() / words, len(np.unique(hashes[x:y])) / words,
                len(np.unique(shingles)) / max(1, len(shingles)), (data[a:b] == 10).sum() / words,
                (data[a:b] == 46).sum() / words, (odd[ends[x:y]] > odd[starts[x:y]]).sum() / words,
            )
    return out


def _best_cut(gain_of: np.ndarray, error: np.ndarray, weight: np.ndarray) -> int:
    """The bin after which to cut so that the two sides differ most from their mean."""
    e, w = np.cumsum(error)[:-1], np.cumsum(weight)[:-1]
    gain = e**2 / (w + 1) + (error.sum() - e) ** 2 / (weight.sum() - w + 1)
    gain_of[0] = gain.max() - error.sum() ** 2 / (weight.sum() + 1)
    return int(gain.argmax()) + 1


def _tree(error: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps of a shallow regression tree over consecutive bins."""
    gain = np.zeros(1)
    cut = _best_cut(gain, error, weight) if depth and len(error) > 1 else 0
    if gain[0] <= 1e-9:
        return np.full(len(error), error.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(error[:cut], weight[:cut], depth - 1), _tree(error[cut:], weight[cut:], depth - 1)])


def _quadrants(error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best single cut of each side of a two-feature grid: its gain and the steps of its four parts."""
    gain, steps = np.zeros(1), np.zeros_like(error)
    x, y = _best_cut(gain, error.sum(1), weight.sum(1)), _best_cut(gain, error.sum(0), weight.sum(0))
    total = 0.0
    for part in ((slice(x), slice(y)), (slice(x), slice(y, None)), (slice(x, None), slice(y)), (slice(x, None), slice(y, None))):
        e, w = error[part].sum(), weight[part].sum() + 1
        steps[part] = e / w
        total += e**2 / w
    return total, steps


@dataclass
class AdditiveModel:
    """Bin edges per feature and the tables of scores, in log-odds."""

    edges: list[np.ndarray]
    tables: np.ndarray
    base: float
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        at = self.bins(features)
        total = self.base + self.tables[np.arange(len(at))[:, None], at].sum(0)
        for (i, j), table in self.pairs.items():
            total = total + table[at[i] * PAIR_BINS // BINS, at[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, share: float) -> AdditiveModel:
    """Fit tables to 0/1 labels, of which ``share`` are 1 among the texts to score.

    Without texts of both labels the model gives ``share`` to every text.
    """
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.empty(0) for x in features.T]
    share = min(max(share, 1e-3), 1 - 1e-3)
    model = AdditiveModel(edges, np.zeros((len(edges), BINS)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    weights = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    at = model.bins(features)
    total = np.full(len(labels), model.base)

    def error_and_weight(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, weights * (labels - p), cells), np.bincount(cell, weights * p * (1 - p), cells)

    for _ in range(ROUNDS):
        for j, cell in enumerate(at):
            step = RATE * _tree(*error_and_weight(cell, BINS))
            model.tables[j] += step
            total += step[cell]
    coarse = at * PAIR_BINS // BINS
    grids = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(at)), 2)}

    def quadrants(cell: np.ndarray) -> tuple[float, np.ndarray]:
        return _quadrants(*(x.reshape(PAIR_BINS, PAIR_BINS) for x in error_and_weight(cell, PAIR_BINS**2)))

    chosen = sorted(grids, key=lambda pair: -quadrants(grids[pair])[0])[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            step = RATE * quadrants(grids[pair])[1]
            model.pairs[pair] += step
            total += step.ravel()[grids[pair]]
    return model


def train(sample: DataFrame, share: float) -> AdditiveModel:
    """Fit a model to the bounded table ``sample(text, label)``; features are worked out in its tasks."""

    def features(batches):
        for batch in batches:
            rows = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.list_(pa.float64())), batch.column("label")], ["features", "label"]
            )

    small_batches(sample.sparkSession)
    rows = sample.mapInArrow(features, "features array<double>, label int").toPandas()
    x = np.array(rows["features"].tolist()).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, rows["label"]))  # the same model however the rows arrive
    return fit(x[order], rows["label"].to_numpy()[order], share)


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Probability that a text is of good quality; null and empty texts get a score too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)), pa.float64())

    return score(text)
