"""A quality classifier: support vectors over naive Bayes features.

Each text becomes a set of n-grams. An n-gram's weight is the log ratio of its
share in good and in bad labelled texts. A linear model with hinge loss is fitted to
the weighted sets by dual coordinate descent, and its margin is turned into a
probability. Fitting takes a bounded sample of the labelled texts; scoring takes all.

The n-grams are of word shapes as well as words. A shape keeps case, digits and
punctuation but not letters (``Word,`` is ``Aa,``), and marks a word that repeats
the one before it. Shouting, tables, stray symbols and stuttering show there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.text_arrays import NOT_SPACE, SAME_BYTE, blocks, mix, split_words

#: Labelled documents, at most, that the model is fitted to.
FIT_ROWS = 20_000
FEATURES = 1 << 18
#: Letters to ``A`` or ``a`` (non-ASCII bytes count as ``a``), digits to ``0``.
_SHAPE = np.array([0x41 if 0x41 <= b <= 0x5A else 0x61 if 0x61 <= b <= 0x7A or b >= 0x80
                   else 0x30 if 0x30 <= b <= 0x39 else b for b in range(256)], np.uint8)


def _shape_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of the words' shapes, with runs of one kind of character shortened to one."""
    shape = _SHAPE[data]
    keep = np.ones(len(shape), bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[offsets[:-1][offsets[:-1] < len(shape)]] = True
    places = np.concatenate([[0], np.cumsum(keep)])
    return split_words(shape[keep], places[offsets], NOT_SPACE, SAME_BYTE).hashes


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct feature numbers of each text, end to end, and where each text's begin."""
    words = split_words(data, offsets, NOT_SPACE)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    repeated = np.zeros(len(owner), np.uint64)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    keys, owners = [], []
    for kind, (tokens, longest) in enumerate(((words.hashes, 1), (_shape_hashes(data, offsets) + repeated, 3))):
        grams = np.full(len(tokens), kind + 1, np.uint64)
        for n in range(longest):
            end = len(tokens) - n
            if end <= 0:
                break
            grams = mix(grams[:end] * np.uint64(3) + tokens[n:])
            inside = owner[:end] == owner[n:]
            keys.append(grams[inside] % np.uint64(FEATURES))
            owners.append(owner[:end][inside])
    if not keys:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    both = np.unique(np.concatenate(owners) * FEATURES + np.concatenate(keys).astype(np.int64))
    return both % FEATURES, np.searchsorted(both, np.arange(len(offsets)) * FEATURES)


class QualityModel(NamedTuple):
    """Weights of the features (naive Bayes ratios included), and the margin's bias, slope and shift."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text, between 0 and 1."""
        features, first = text_features(data, offsets)
        margins = _sums(self.weights[features], first) / _norms(self.ratios, features, first) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[first])


def _norms(ratios: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(_sums(ratios[features] ** 2, first), 1e-9))


def log_count_ratios(features: pa.ListArray, good: np.ndarray) -> np.ndarray:
    """Log of each feature's share among good texts over its share among bad ones, smoothed by one."""
    of_good = np.repeat(good, np.diff(features.offsets.to_numpy()))
    features = features.flatten().to_numpy()
    counts = np.stack([np.bincount(features[of_good == k], minlength=FEATURES) for k in (False, True)]) + 1.0
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(row: Callable[[int], tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int,
              cost: float = 1.0, passes: int = 12, seed: int = 42) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model with hinge loss, by dual coordinate descent.

    ``row`` gives the sparse vector (indices, values) of each of the ``labels``, which are 1 or -1.
    Both classes get the same total cost. The bias is the weight of a constant 1.
    """
    weights, bias = np.zeros(size), 0.0
    alphas = np.zeros(len(labels))
    share = np.where(labels > 0, (labels > 0).mean(), (labels < 0).mean())
    limits = cost * 0.5 / np.maximum(share, 1e-9)
    lengths = np.array([values @ values + 1 for _, values in map(row, range(len(labels)))])
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(labels)):
            indices, values = row(i)
            gradient = labels[i] * (weights[indices] @ values + bias) - 1
            new = min(max(alphas[i] - gradient / lengths[i], 0.0), limits[i])
            if new != alphas[i]:
                step = (new - alphas[i]) * labels[i]
                weights[indices] += step * values
                bias += step
                alphas[i] = new
    return weights, bias


def fit_probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins (Newton's method, slightly damped)."""
    slope, shift = 1.0, 0.0
    x = np.stack([margins, np.ones(len(margins))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target))
        slope, shift = slope - step[0], shift - step[1]
        if abs(step).max() < 1e-6:
            break
    return float(slope), float(shift)


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``text, label`` of at most ``fit_rows`` labelled documents, a stable random choice by their ids' hashes.

    Both tables have ``doc_id``. The choice is small enough to go to the documents,
    so no text is shuffled.
    """
    chosen = (labels.filter(F.col(label_col).isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
              .select("doc_id", F.col(label_col).cast("int").alias("label")))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit the classifier to a bounded table of ``text`` and ``label`` (1 good, 0 bad).

    A fifth of the rows sets the probability curve and the others fit the linear
    model. Without examples of both labels every score is the share of label 1, or
    0.5 when there are no labels at all.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                features, first = text_features(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(features.astype(np.int32)))
                rest = batch.slice(row, len(lists))
                yield pa.RecordBatch.from_arrays([lists, rest["label"], rest["place"]], names=["features", "label", "place"])

    fitted = (labelled.select("text", "label", F.xxhash64("text").alias("place"))
              .mapInArrow(extract, "features array<int>, label int, place long").toArrow())
    order = pc.sort_indices(fitted["place"]).to_numpy()
    good = fitted["label"].to_numpy()[order] == 1
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), 0.0, 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    lists = fitted["features"].combine_chunks()
    ratios = log_count_ratios(lists, fitted["label"].to_numpy() == 1)
    features, first = lists.values.to_numpy(), lists.offsets.to_numpy()
    del fitted
    norms = np.array([max(np.sqrt(values @ values), 1e-9) for values in
                      (ratios[features[first[k]:first[k + 1]]] for k in order)])

    def vector(i: int) -> tuple[np.ndarray, np.ndarray]:
        """The weighted set of a text, made anew each time: all of them would take many times the memory of the sets."""
        indices = features[first[order[i]]:first[order[i] + 1]]
        return indices, ratios[indices] / norms[i]

    held = np.arange(len(order)) % 5 == 4
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held[:] = True
        fit_on = np.arange(len(order))
    else:
        fit_on = np.flatnonzero(~held)
    weights, bias = fit_hinge(lambda k: vector(fit_on[k]), np.where(good, 1, -1)[fit_on], FEATURES)
    margins = np.array([weights[i] @ v + bias for i, v in map(vector, np.flatnonzero(held))])
    slope, shift = fit_probability(margins, good[held])
    del lists, features
    pa.default_memory_pool().release_unused()
    return QualityModel(weights * ratios, ratios, bias, slope, shift)


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function of a text column that gives each text's score; a null text is scored like an empty one."""
    broadcast = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(broadcast.value.scores(data, offsets) for _, data, offsets in blocks(texts))]))

    return F.arrow_udf(score, "double")


def score_quality(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row, repeated ones and those without an id included."""
    return documents.select(F.col(id_col).alias("doc_id"), quality_score(documents.sparkSession, model)(F.col(text_col)).alias("score"))
