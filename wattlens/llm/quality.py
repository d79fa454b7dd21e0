"""Scores text quality with a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and each bin adds a number to the score: one table for each feature and one
for each of the most telling pairs. The tables are learnt by boosting: again and again, one shallow tree for each
table in turn moves it a little towards what the others leave unexplained. Scoring is looking up and adding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.samples import labelled_sample
from wattlens.llm.texts import owners, slices, split_words

FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "repeated_neighbours",
    "most_common_word",
    "capitals",
    "digits",
    "signs",
    "sign_words",
    "bytes_per_line",
)
_BYTE = np.arange(256)
_CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
_SMALL = (_BYTE >= 97) & (_BYTE <= 122)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SIGN = (_BYTE > 32) & (_BYTE < 127) & ~_CAPITAL & ~_SMALL & ~_DIGIT


def text_features(texts: pa.Array) -> np.ndarray:
    """The :data:`FEATURES` of each text, one row each; shares are 0 where there is nothing to share."""
    n = len(texts)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(texts.to_numpy(zero_copy_only=False).tolist()).encode(), np.uint8)
    filled, heads = np.flatnonzero(sizes), (np.cumsum(sizes) - sizes)[sizes > 0]

    def of_bytes(table: np.ndarray) -> np.ndarray:
        out = np.zeros(n)
        if len(filled):
            out[filled] = np.add.reduceat(table.astype(np.uint8)[data], heads, dtype=np.int64)
        return out

    words, ends = split_words(texts)
    counts, owner = np.diff(ends, prepend=0), owners(ends)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    lengths = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False)[codes] if len(words) else np.zeros(0)
    unusual = pc.match_substring_regex(coded.dictionary, r"[^\pL\pN.,;:!?'\-]").to_numpy(zero_copy_only=False)
    marked = unusual[codes] if len(words) else np.zeros(0)

    def of_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, n)

    pairs, times = np.unique(owner * max(len(coded.dictionary), 1) + codes, return_counts=True)
    holder = pairs // max(len(coded.dictionary), 1)
    most = np.zeros(n)
    np.maximum.at(most, holder, times)
    same = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    letters, capitals = of_bytes(_CAPITAL | _SMALL), of_bytes(_CAPITAL)
    per_word, per_byte = np.maximum(counts, 1), np.maximum(sizes, 1)
    return np.stack(
        [
            np.log1p(counts),
            of_words(lengths) / per_word,
            of_words(lengths <= 3) / per_word,
            np.bincount(holder, minlength=n) / per_word,
            np.bincount(owner[1:][same], minlength=n) / per_word,
            most / per_word,
            capitals / np.maximum(letters, 1),
            of_bytes(_DIGIT) / per_byte,
            of_bytes(_SIGN) / per_byte,
            of_words(marked) / per_word,
            np.log1p(sizes / (1 + of_bytes(_BYTE == 10))),
        ],
        axis=1,
    )


@dataclass
class AdditiveModel:
    """Bin edges for each feature, a table for each, and tables for pairs of features."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row."""
        b = self.bins(features)
        total = self.base + sum(table[b[:, i]] for i, table in enumerate(self.single))
        total = total + sum(table[b[:, i], b[:, j]] for (i, j), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _step(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return np.clip(g / (h + 1.0), -4, 4)


def _tree_of_one(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The best tree of up to three leaves over the bins of a feature, as one value for each bin."""
    left_g, left_h = np.concatenate([[0], np.cumsum(g)]), np.concatenate([[0], np.cumsum(h)])
    a, b = np.triu_indices(len(g) + 1)
    middle = _gain(left_g[b] - left_g[a], left_h[b] - left_h[a])
    gains = _gain(left_g[a], left_h[a]) + middle + _gain(left_g[-1] - left_g[b], left_h[-1] - left_h[b])
    k = int(np.argmax(gains))
    out = np.empty(len(g))
    for low, high in ((0, a[k]), (a[k], b[k]), (b[k], len(g))):
        out[low:high] = _step(left_g[high] - left_g[low], left_h[high] - left_h[low])
    return out


def _tree_of_two(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that cuts each of two features once, as one value for each pair of bins; and its gain."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h)]
    parts = [(s, s[:, -1:] - s, s[-1:, :] - s, s[-1, -1] - s[:, -1:] - s[-1:, :] + s) for s in sums]
    gains = sum(_gain(x, y) for x, y in zip(*parts, strict=True))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = [float(_step(x[i, j], y[i, j])) for x, y in zip(*parts, strict=True)]
    out = np.empty_like(g)
    out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:] = values
    return out, float(gains[i, j])


def fit_quality(features: np.ndarray, good: np.ndarray, rounds: int = 120, rate: float = 0.15, pairs: int = 6) -> AdditiveModel:
    """Learns the tables from features and labels (1 for good). Without rows of both kinds the score is constant."""
    shares = np.linspace(0, 1, 33)[1:-1] if len(features) else []
    edges = [np.unique(np.quantile(column, shares)) if len(column) else np.zeros(0) for column in features.T]
    share = (good.sum() + 0.5) / (len(good) + 1.0)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    if len(good) == 0 or good.min() == good.max():
        return model
    b, total = model.bins(features), np.full(len(good), model.base)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, good - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.single):
            tree = rate * _tree_of_one(*sums(b[:, i], len(table)))
            table += tree
            total += tree[b[:, i]]
    gains = {}
    for i in range(len(edges)):
        for j in range(i):
            shape = len(model.single[i]), len(model.single[j])
            gains[i, j] = _tree_of_two(*(s.reshape(shape) for s in sums(b[:, i] * shape[1] + b[:, j], shape[0] * shape[1])))[1]
    model.pairs = {p: np.zeros((len(model.single[p[0]]), len(model.single[p[1]]))) for p in sorted(gains, key=gains.get)[-pairs:]}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            tree = rate * _tree_of_two(*(s.reshape(table.shape) for s in sums(b[:, i] * table.shape[1] + b[:, j], table.size)))[0]
            table += tree
            total += tree[b[:, i], b[:, j]]
    return model


def _measured(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``quality`` and the ``features`` of each text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features = text_features(batch.column("text"))
            rows = pa.array(list(features), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), rows], names=["quality", "features"])

    return documents.select(F.col("quality").cast("double"), "text").mapInArrow(measure, "quality double, features array<double>")


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = 12_000) -> AdditiveModel:
    """A model from at most ``most`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) that have a document."""
    sample = labelled_sample(documents.select("doc_id", "text"), labels.select("doc_id", "quality").filter("quality IS NOT NULL"), most)
    rows = _measured(sample).collect()
    features = np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES))
    return fit_quality(features, np.array([r["quality"] for r in rows]))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document. A null text is an empty one; repeated
    rows and rows without ``doc_id`` are scored each."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.scores(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
