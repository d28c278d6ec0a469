"""Validation errors of many forests, whose trees are grown together and shared.

Trees are grown level by level from histograms, so a tree cut off at some depth is the tree that a
fit of that depth gives, and the first trees of a large forest are a smaller one.  Settings that agree
in the features drawn per split therefore share their trees: each is grown once, as deep as the
deepest forest needs it, and can grow on when later settings ask for more.

A task adds up the histograms of some trees over one part of the rows, and the parts are summed per tree.
How much is shuffled depends on the trees and on the number of parts, which the cluster's cores bound.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.models import most_parts

BINS = 32
#: Cut of a node that is not split: all its rows go left, to a node of the same value.
WHOLE = 255
#: Bytes of histograms that a task holds.
TASK_BYTES = 1 << 26
#: How often a bootstrap sample draws a row (Poisson of mean 1), by a random 16-bit number.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7, 8])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Tree:
    """Nodes in heap order: node i has the children 2i and 2i + 1; rows with a bin above the cut go right."""

    features_per_split: int
    number: int
    depth: int = 0
    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint8))
    cut: np.ndarray = field(default_factory=lambda: np.full(1, WHOLE, np.uint8))
    value: np.ndarray = field(default_factory=lambda: np.zeros(2, np.float32))

    def drawn(self, seed: int, n_features: int) -> np.ndarray:
        """The features that each node of the lowest level may be split by."""
        order = np.random.default_rng([seed, self.features_per_split, self.number, self.depth]).random((1 << self.depth, n_features))
        return order.argsort(axis=1)[:, :self.features_per_split]

    def step(self, node: np.ndarray, bins: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The children that rows at ``node`` go to; a row's bins start at ``at``."""
        return 2 * node + (bins[at + self.feature[node]] > self.cut[node])

    def grow(self, feature: np.ndarray, cut: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        own, split = self.value[1 << self.depth:], cut != WHOLE
        children = np.stack([np.where(split, left, own), np.where(split, right, own)], 1).ravel()
        self.feature, self.cut = np.append(self.feature, feature), np.append(self.cut, cut)
        self.value = np.append(self.value, children.astype(np.float32))
        self.depth += 1


def histograms(tree: Tree, seed: int, block: int, bins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and label sums of the tree's bootstrap sample, by drawn feature, node of the lowest level and bin.

    ``seed``, the tree and ``block``, a number for these rows, decide which rows the sample has.
    """
    d = len(bins) // len(labels)
    times = DRAWS[np.random.default_rng([seed, tree.features_per_split, tree.number, block]).integers(0, 1 << 16, len(labels), np.uint16)]
    rows = np.flatnonzero(times > 0)
    at, node = rows * d, np.ones(len(rows), np.int64)
    for _ in range(tree.depth):
        node = tree.step(node, bins, at)
    if tree.depth:
        open_ = tree.cut[node >> 1] != WHOLE
        rows, at, node = rows[open_], at[open_], node[open_]
    node -= 1 << tree.depth
    weights = times[rows].astype(float)
    weighted, drawn = weights * labels[rows], tree.drawn(seed, d)
    counts, sums = np.zeros((2, tree.features_per_split, BINS << tree.depth))
    for j in range(tree.features_per_split):
        cell = node * BINS + bins[at + drawn[node, j]]
        counts[j] = np.bincount(cell, weights, counts.shape[1])
        sums[j] = np.bincount(cell, weighted, counts.shape[1])
    return counts, sums


def best_splits(counts: np.ndarray, sums: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature, cut and both means of the split that lowers each node's squared error most."""
    n, s = (np.cumsum(h.reshape(drawn.shape[1], -1, BINS), axis=2) for h in (counts, sums))
    all_n, all_s = n[:, :, -1:], s[:, :, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        left, right = s / n, (all_s - s) / (all_n - n)
        gain = np.where((n > 0) & (n < all_n), s * left + (all_s - s) * right - all_s * all_s / all_n, -1)
    nodes = np.arange(gain.shape[1])
    best = gain.transpose(1, 0, 2).reshape(len(nodes), -1).argmax(1)
    j, cut = best // BINS, best % BINS
    split = gain[j, nodes, cut] > 1e-9 * np.maximum(all_n[0, :, 0], 1)
    return (drawn[nodes, j].astype(np.uint8), np.where(split, cut, WHOLE).astype(np.uint8),
            *(np.where(split, mean[j, nodes, cut], 0).astype(np.float32) for mean in (left, right)))


class SharedForests:
    """Regression forests on ``train``: bootstrap samples, variance as impurity, 32 bins a feature."""

    def __init__(self, train: DataFrame, features: Sequence[str], label: str, seed: int = 42):
        self.features, self.label, self.seed = list(features), label, seed
        self.trees: dict[tuple[int, int], Tree] = {}
        self.mean = train.agg(F.avg(label)).first()[0] or 0.0
        self.edges = self._edges(train)
        self.rows = self.binned(train, 200_000)
        self.parts = self.rows.rdd.getNumPartitions()

    def _edges(self, train: DataFrame) -> list[np.ndarray]:
        """Upper ends of each feature's bins but the last: between all values if they are few, else quantiles."""
        numbers = train.select(*(F.col(f).cast("double").alias(f"c{i}") for i, f in enumerate(self.features)))
        about = numbers.agg(*(F.approx_count_distinct(c) for c in numbers.columns)).first()
        quantiles = numbers.approxQuantile(numbers.columns, [i / BINS for i in range(1, BINS)], 1e-3)
        edges = [np.unique(q) for q in quantiles]
        for i, c in enumerate(numbers.columns):
            if about[i] <= 2 * BINS:
                values = np.sort([r[0] for r in numbers.select(c).where(f"not isnan({c})").distinct().collect()])
                if len(values) <= BINS:
                    edges[i] = (values[1:] + values[:-1]) / 2
        return edges

    def binned(self, df: DataFrame, block_rows: int) -> DataFrame:
        """The rows in blocks: their bins, one byte each, and their labels less the mean in training."""
        edges, mean = self.edges, self.mean

        def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            *x, y = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
            bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x, strict=True)], 1).astype(np.uint8)
            return pa.RecordBatch.from_arrays([pa.array([bins.tobytes()]), pa.array([(y - mean).tobytes()])], ["bins", "labels"])

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, n = [], 0
            for batch in batches:
                held, n = [*held, batch], n + batch.num_rows
                if n >= block_rows:
                    yield block(held)
                    held, n = [], 0
            if n:
                yield block(held)

        parts = min(-(-df.count() // block_rows) or 1, most_parts(df))
        numbers = df.select(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*self.features, self.label])))
        return numbers.repartition(parts).mapInArrow(pack, "bins binary, labels binary").persist()

    def _each(self, blocks: DataFrame, groups: int) -> DataFrame:
        """Every block with every number below ``groups``, each pair of parts in a task of its own."""
        numbers = blocks.sparkSession.range(0, groups, 1, groups).withColumnRenamed("id", "part")
        return blocks.crossJoin(numbers.hint("shuffle_replicate_nl")).select("part", "bins", "labels")

    def _grow_level(self, trees: list[Tree]) -> None:
        """Split the lowest nodes of trees that are equally deep."""
        context, seed, d = self.rows.sparkSession.sparkContext, self.seed, len(self.features)
        size = sum(16 * t.features_per_split * BINS << t.depth for t in trees)
        groups = min(len(trees), max(-(-size // TASK_BYTES), 2 * context.defaultParallelism // self.parts, 1))
        shared = context.broadcast(trees)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[int, list[np.ndarray]] = {}
            for part, bins, labels in ((r["part"], r["bins"], r["labels"]) for b in batches for r in b.to_pylist()):
                block = zlib.crc32(labels, zlib.crc32(bins))
                for i in range(part, len(shared.value), groups):
                    new = histograms(shared.value[i], seed, block, np.frombuffer(bins, np.uint8), np.frombuffer(labels))
                    found[i] = [a + b for a, b in zip(found[i], new, strict=True)] if i in found else list(new)
            for i, (counts, sums) in found.items():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([counts.astype(np.uint32).tobytes()]),
                                                  pa.array([sums.astype(np.float32).tobytes()])], ["tree", "counts", "sums"])

        def split(parts: pd.DataFrame) -> pd.DataFrame:
            i = int(parts["tree"].iloc[0])
            tree = shared.value[i]
            counts, sums = (sum(np.frombuffer(b, kind).astype(float) for b in parts[name])
                            for name, kind in (("counts", np.uint32), ("sums", np.float32)))
            found = best_splits(counts, sums, tree.drawn(seed, d))
            return pd.DataFrame({"tree": [i], **{n: [a.tobytes()] for n, a in zip(("feature", "cut", "low", "high"), found, strict=True)}})

        levels = (self._each(self.rows, groups).mapInArrow(add_up, "tree long, counts binary, sums binary")
                  .groupBy("tree").applyInPandas(split, "tree long, feature binary, cut binary, low binary, high binary"))
        for r in levels.collect():
            trees[r["tree"]].grow(np.frombuffer(r["feature"], np.uint8), np.frombuffer(r["cut"], np.uint8),
                                  np.frombuffer(r["low"], np.float32), np.frombuffer(r["high"], np.float32))
        shared.unpersist()

    def grow(self, settings: Sequence[dict]) -> None:
        """Grow what forests of these ``n_trees``, ``max_depth`` and ``max_features`` still lack."""
        wanted: dict[tuple[int, int], int] = {}
        for s in settings:
            for i in range(s["n_trees"]):
                key = min(s["max_features"], len(self.features)), i
                wanted[key] = max(wanted.get(key, 0), s["max_depth"])
                self.trees.setdefault(key, Tree(*key))
        for depth in range(max(wanted.values(), default=0)):
            if trees := [self.trees[k] for k, most in wanted.items() if self.trees[k].depth == depth < most]:
                self._grow_level(trees)

    def losses(self, settings: Sequence[dict], blocks: DataFrame) -> list[float]:
        """Mean squared error of each setting's forest on rows from ``binned``."""
        self.grow(settings)
        by_draw: dict[int, list[tuple[int, int, int]]] = {}
        for i, s in enumerate(settings):
            by_draw.setdefault(min(s["max_features"], len(self.features)), []).append((i, s["n_trees"], s["max_depth"]))
        groups = [(forests, [self.trees[draw, i] for i in range(max(n for _, n, _ in forests))]) for draw, forests in by_draw.items()]
        shared = blocks.sparkSession.sparkContext.broadcast(groups)

        def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for r in (r for b in batches for r in b.to_pylist()):
                bins, labels = np.frombuffer(r["bins"], np.uint8), np.frombuffer(r["labels"])
                forests, trees = shared.value[r["part"]]
                at, total = np.arange(len(labels)) * (len(bins) // len(labels)), {i: np.zeros(len(labels)) for i, _, _ in forests}
                for number, tree in enumerate(trees):
                    node = np.ones(len(labels), np.int64)
                    asked = [(i, depth) for i, n, depth in forests if number < n]
                    for depth in range(max(depth for _, depth in asked) + 1):
                        for i, _ in (a for a in asked if a[1] == depth):
                            total[i] += tree.value[node]
                        if depth < tree.depth:
                            node = tree.step(node, bins, at)
                yield pa.RecordBatch.from_arrays([
                    pa.array([i for i, _, _ in forests]), pa.array([float(((total[i] / n - labels)**2).sum()) for i, n, _ in forests]),
                    pa.array([len(labels)] * len(forests))], ["setting", "squares", "n"])

        found = (self._each(blocks, len(groups)).mapInArrow(errors, "setting long, squares double, n long")
                 .groupBy("setting").agg((F.sum("squares") / F.sum("n")).alias("loss")).collect())
        shared.unpersist()
        by_setting = {r["setting"]: r["loss"] for r in found}
        return [by_setting[i] for i in range(len(settings))]
