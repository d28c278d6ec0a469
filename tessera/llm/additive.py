"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees, boosted in a cycle over the features, add up to one lookup table per
feature; then trees over the strongest pairs add up to one table per pair.  A score is
the sum of table entries, so it takes a few vectorised additions per text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.statistics import COUNTS, COUNTS_SCHEMA, text_counts
from tessera.llm.tables import carries_other_columns, hashed_sample, per_text, stored
from tessera.llm.texts import blocks


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Feature matrix of texts, from their counts; shares are zero for empty texts."""
    c = {name: np.asarray(values, float) for name, values in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_words"] / lines,
        c["n_symbols"] / words, c["n_marks"] / words, c["n_upper"] / chars, c["n_digits"] / chars,
        c["n_dup_lines"] / lines, c["n_short_lines"] / lines, c["n_repeat_words"] / words,
        c["n_echoes"] / words, c["n_distinct_words"] / words,
    ])


def _split(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[float, int]:
    """Best gain and cut (first bin on the right) for bins in order."""
    left_g, left_h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
    g, h = grad.sum(), hess.sum()
    if not len(left_g):
        return 0.0, 0
    gain = left_g**2 / (left_h + ridge) + (g - left_g)**2 / (h - left_h + ridge) - g**2 / (h + ridge)
    cut = int(np.argmax(gain))
    return float(gain[cut]), cut + 1


def _tree(grad: np.ndarray, hess: np.ndarray, ridge: float, depth: int) -> np.ndarray:
    """Leaf value per bin of a tree that cuts the bins up to ``depth`` times in a row."""
    gain, cut = _split(grad, hess, ridge) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(grad), grad.sum() / (hess.sum() + ridge))
    return np.concatenate([_tree(grad[:cut], hess[:cut], ridge, depth - 1),
                           _tree(grad[cut:], hess[cut:], ridge, depth - 1)])


def _pair_tree(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts the first feature, then each side by the second."""
    best, values = 0.0, np.full(grad.shape, grad.sum() / (hess.sum() + ridge))
    for cut in range(1, len(grad)):
        sides = [(grad[:cut].sum(0), hess[:cut].sum(0)), (grad[cut:].sum(0), hess[cut:].sum(0))]
        gain = sum(_split(g, h, ridge)[0] + g.sum()**2 / (h.sum() + ridge) for g, h in sides)
        gain -= grad.sum()**2 / (hess.sum() + ridge)
        if gain > best:
            rows = [_tree(g, h, ridge, 1) for g, h in sides]
            best, values = gain, np.repeat(np.stack(rows), [cut, len(grad) - cut], axis=0)
    return best, values


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``probability`` scores a feature matrix."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, (edges, values) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += values[np.searchsorted(edges, x[:, j], "right")]
        for i, j, values in self.pairs:
            total += values[np.searchsorted(self.coarse[i], x[:, i], "right"),
                            np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(x: np.ndarray, y: np.ndarray, cycles: int = 120, rate: float = 0.15, bins: int = 48,
                 n_pairs: int = 5, ridge: float = 2.0) -> AdditiveModel:
    """Fit on binned features; without rows the model gives 0.5, with one class nearly that class."""
    cut = lambda values, n: np.unique(np.quantile(values, np.linspace(0, 1, n + 1)[1:-1])) if len(values) else np.zeros(0)
    width = x.shape[1]
    edges = [cut(x[:, j], bins) for j in range(width)]
    coarse = [cut(x[:, j], 8) for j in range(width)]
    binned = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(edges)]
    rough = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(coarse)]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], coarse, [])
    if not len(y):
        return model
    total = np.full(len(y), model.base)

    def slopes(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, y - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(cycles):
        for j in range(width):
            step = rate * _tree(*slopes(binned[j], len(edges[j]) + 1), ridge, 2)
            model.tables[j] += step
            total += step[binned[j]]

    shapes = {(i, j): (len(coarse[i]) + 1, len(coarse[j]) + 1) for i, j in combinations(range(width), 2)}
    cells = lambda i, j: rough[i] * shapes[i, j][1] + rough[j]

    def pair_step(i: int, j: int) -> tuple[float, np.ndarray]:
        grad, hess = slopes(cells(i, j), shapes[i, j][0] * shapes[i, j][1])
        return _pair_tree(grad.reshape(shapes[i, j]), hess.reshape(shapes[i, j]), ridge)

    chosen = sorted(shapes, key=lambda ij: -pair_step(*ij)[0])[:n_pairs]
    added = {pair: np.zeros(shapes[pair]) for pair in chosen}
    for _ in range(cycles // 4):
        for pair in chosen:
            step = rate * pair_step(*pair)[1]
            added[pair] += step
            total += step.ravel()[cells(*pair)]
    model.pairs = [(i, j, values) for (i, j), values in added.items()]
    return model


def _learn(counted: DataFrame, labels: DataFrame, held_out: str, max_training_rows: int) -> Broadcast:
    """The model fitted on the counts of labelled documents, for all tasks."""
    known = (labels.where(f"quality is not null and not ({held_out})")
             .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("quality")))
    sample = hashed_sample(counted.select("doc_id", *COUNTS).join(known, "doc_id"), "doc_id", max_training_rows).toPandas()
    return counted.sparkSession.sparkContext.broadcast(
        fit_additive(features(sample[list(COUNTS)]), sample["quality"].to_numpy(float)))


@carries_other_columns("doc_id", "text")
def score_quality(documents: DataFrame, labels: DataFrame, held_out: str = "false",
                  max_training_rows: int = 40_000) -> DataFrame:
    """Add the probability ``score`` of being good text to each document; ``text`` is dropped.

    documents: ``doc_id``, ``text`` and any other columns, which stay.  labels: ``doc_id`` and
    ``quality`` (1 good, 0 bad; repeated rows are averaged, null rows ignored).  held_out: an SQL
    condition on ``doc_id``; labels of those rows are never read.  The model is fitted on at most
    ``max_training_rows`` labelled documents, those of smallest hashed id.  Null and empty texts
    get a score like any other; without labels every score is 0.5.
    """
    counted = stored(per_text(documents, "text", COUNTS_SCHEMA, text_counts), "quality-features")
    model = _learn(counted, labels, held_out, max_training_rows)

    @F.pandas_udf("double")
    def probability(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(model.value.probability(features(counts)))

    return counted.withColumn("score", probability(F.struct(*COUNTS))).drop(*COUNTS)


def keep_good_texts(documents: DataFrame, labels: DataFrame, least: float, held_out: str = "false",
                    max_training_rows: int = 40_000) -> DataFrame:
    """The documents that ``score_quality`` gives ``least`` or more, all columns unchanged.

    Texts are counted a second time where they are, so none is shuffled to meet its score.
    """
    counted = stored(per_text(documents.select("doc_id", "text"), "text", COUNTS_SCHEMA, text_counts), "quality-features")
    model = _learn(counted, labels, held_out, max_training_rows)

    @F.arrow_udf("double")
    def probability(text: pa.Array) -> pa.Array:
        scores = [model.value.probability(features(dict(zip(COUNTS, text_counts(block), strict=True)))) for block in blocks(text)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return documents.where(probability("text") >= least)
