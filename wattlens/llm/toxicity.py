"""Predicts toxicity with a chain of classifiers, one for each category and the last for toxicity as such.

The categories are toxic texts by language, since languages share few toxic words. Each link is a linear model over
words and word beginnings that sees the probabilities of the categories before it. While learning, these come
from models that haven't seen the text, so later links don't trust them more than they will deserve.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.samples import labelled_sample
from wattlens.llm.texts import owners, slices, split_words, stored

TOXIC = "toxic"
FOLDS = 4
_LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """A word's features: the word itself, marked as whole, and its beginnings of four and five letters."""
    found = []
    for part in _LETTERS.findall(word.lower()):
        found += [f"={part}", *(part[:n] for n in (4, 5) if len(part) >= n)]
    return found


def present(texts: pa.Array, numbers: dict[str, int] | None) -> tuple[np.ndarray, list]:
    """Which features each text has, as pairs of text number and feature, each once.

    With ``numbers`` only those features count; otherwise all do, numbered as in the list returned.
    """
    words, ends = split_words(texts)
    coded = words.dictionary_encode()
    names: dict[str, int] = {} if numbers is None else numbers
    of_word = []
    for word in coded.dictionary.to_numpy(zero_copy_only=False).tolist():
        if numbers is None:
            of_word.append([names.setdefault(f, len(names)) for f in word_features(word)])
        else:
            of_word.append([names[f] for f in word_features(word) if f in names])
    sizes = np.fromiter(map(len, of_word), np.int64, len(of_word))
    flat = np.fromiter((f for found in of_word for f in found), np.int64, int(sizes.sum()))
    codes = coded.indices.to_numpy()
    useful = np.flatnonzero(sizes[codes]) if len(codes) else np.zeros(0, np.int64)
    many, first = sizes[codes[useful]], (np.cumsum(sizes) - sizes)[codes[useful]]
    at = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())
    pairs = np.unique(np.repeat(owners(ends)[useful], many) * max(len(names), 1) + flat[at])
    return np.stack(np.divmod(pairs, max(len(names), 1)), axis=1), list(names)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method with steps halved until they help."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - y @ z + w @ ridge @ w / 2)

    now = loss(w)
    for _ in range(25):
        p = _probability(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        while (after := loss(w + step)) > now and np.abs(step).max() >= 1e-4:
            step /= 2
        if np.abs(step).max() < 1e-4:
            break
        w, now = w + step, after
    return w


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class ToxicityChain:
    """The categories in order; for each its features and weights, those of earlier categories and the constant last."""

    categories: list[str]
    features: list[str]
    chosen: list[np.ndarray] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)

    def predict(self, has: np.ndarray) -> np.ndarray:
        """Probabilities of all categories for rows that say which features a text has."""
        earlier = np.zeros((len(has), 0))
        for columns, w in zip(self.chosen, self.weights, strict=True):
            z = has[:, columns] @ w[: len(columns)] + earlier @ w[len(columns) : -1] + w[-1]
            earlier = np.concatenate([earlier, _probability(z)[:, None]], axis=1)
        return earlier


def fit_chain(has: np.ndarray, labels: np.ndarray, features: list[str], categories: list[str], per_category: int) -> ToxicityChain:
    """Learns the links in order. ``labels`` has a column for each category."""
    chain, folds = ToxicityChain(categories, features), np.arange(len(has)) % FOLDS
    earlier = np.zeros((len(has), 0))
    for k in range(len(categories)):
        y = labels[:, k]
        n, share = has.sum(axis=0), y.mean() if len(y) else 0.0
        surprise = (y @ has - n * share) / np.sqrt(n * share * (1 - share) + 1e-9) if len(y) else np.zeros(len(features))
        columns = np.sort(np.argsort(-surprise, kind="stable")[:per_category])
        x = np.concatenate([has[:, columns], earlier], axis=1)
        unseen = np.zeros(len(has))
        for f in range(FOLDS):
            if (folds == f).any():
                w = _fit(x[folds != f], y[folds != f])
                unseen[folds == f] = _probability(x[folds == f] @ w[:-1] + w[-1])
        chain.chosen.append(columns)
        chain.weights.append(_fit(x, y))
        earlier = np.concatenate([earlier, unseen[:, None]], axis=1)
    return chain


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = 8000, per_category: int = 80) -> ToxicityChain:
    """A chain from at most ``most`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1) that have a document (``doc_id``,
    ``lang``, ``text``). ``per_category`` features of each category are kept, those most typical of it."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic IS NOT NULL")
    sample = stored(labelled_sample(documents.select("doc_id", "lang", "text"), labels, most), "toxicity-sample")
    counts = sample.filter("toxic = 1 AND lang IS NOT NULL").groupBy("lang").count().collect()
    languages = [r["lang"] for r in sorted(counts, key=lambda r: (-r["count"], r["lang"]))]

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs, names = present(batch.column("text"), None)
            ends = np.searchsorted(pairs[:, 0], np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names, pa.string()).take(pa.array(pairs[:, 1])))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), lists], names=["lang", "toxic", "features"])

    listed = sample.select("lang", "toxic", "text").mapInArrow(list_features, "lang string, toxic int, features array<string>")
    each = listed.select("lang", "toxic", F.explode("features").alias("feature"))
    # Features of toxic texts rank by how much more often they are toxic than texts are.
    tests = {TOXIC: F.col("toxic")} | {name: F.when(F.col("lang") == name, F.col("toxic")).otherwise(0) for name in languages}
    counted = [F.count("*").alias("n"), *(F.sum(t).alias(f"t{i}") for i, t in enumerate(tests.values()))]
    totals = sample.agg(*counted).first()
    seen = each.groupBy("feature").agg(*counted).filter("n >= 3")
    seen, features = stored(seen, "toxicity-features"), set()
    for i in range(len(tests)):
        share = (totals[f"t{i}"] or 0) / max(totals["n"], 1)
        surprise = (F.col(f"t{i}") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share) + 1e-9))
        features |= {r["feature"] for r in seen.orderBy(surprise.desc(), "feature").limit(per_category).collect()}
    known = sorted(features)
    rows = _measured(sample.select("doc_id", "lang", "toxic", "text"), known).orderBy("doc_id").collect()
    has = np.zeros((len(rows), len(known)))
    for i, r in enumerate(rows):
        has[i, r["features"]] = 1
    toxic = np.array([r["toxic"] for r in rows], float)
    by_language = [toxic * np.array([r["lang"] == name for r in rows], float) for name in languages]
    categories = [*(f"{TOXIC}_{name}" for name in languages), TOXIC]
    return fit_chain(has, np.stack([*by_language, toxic], axis=1), known, categories, per_category)


def _measured(sample: DataFrame, features: list[str]) -> DataFrame:
    numbers = {f: i for i, f in enumerate(features)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs, _ = present(batch.column("text"), numbers)
            ends = np.searchsorted(pairs[:, 0], np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs[:, 1], pa.int32()))
            kept = [batch.column(c) for c in ("doc_id", "lang", "toxic")]
            yield pa.RecordBatch.from_arrays([*kept, lists], names=["doc_id", "lang", "toxic", "features"])

    typed = sample.select(F.col("doc_id").cast("long"), "lang", "toxic", "text")
    return typed.mapInArrow(measure, "doc_id long, lang string, toxic int, features array<int>")


def score_toxicity(documents: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, the last link's) and ``categories``, the probability of each, for every document.

    A null text is an empty one; repeated rows and rows without ``doc_id`` are scored each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {f: i for i, f in enumerate(chain.features)}
        for batch in slices(batches):
            pairs, _ = present(batch.column("text"), numbers)
            has = np.zeros((batch.num_rows, len(numbers)))
            has[pairs[:, 0], pairs[:, 1]] = 1
            found = chain.predict(has)
            each = pa.array([list(zip(chain.categories, p, strict=True)) for p in found.tolist()], pa.map_(pa.string(), pa.float64()))
            columns = [batch.column("doc_id"), pa.array(found[:, -1]), each]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "categories"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double, categories map<string,double>")
