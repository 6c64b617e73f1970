"""Random forests of regression trees whose leaves stay small on tables of any size.

The number of nodes grows with the table, so statistics of all nodes cannot be
added up across the cluster for long.  Only nodes with too many rows for a task are
split that way.  Below them, the rows of each node meet in one task, which grows the rest of
the tree and sends the rows to be predicted down to their leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from empirica.sources.tables import stage

# Sums of squares that differ by less than this share are equal up to rounding.
ROUNDING = 1e-12
BLOCK_ROWS = 200_000
# How often a row is drawn into a tree's sample is Poisson distributed with mean 1.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), np.arange(65536) / 65536, side="right").astype(np.uint8)


def draws(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in the sample of ``tree``; depends on the row's 64-bit key alone."""
    mixed = keys ^ np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return DRAWS[mixed >> np.uint64(48)]


def histograms(place: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, places: int, bins: int) -> np.ndarray:
    """Rows and sum of ``y`` per place, feature and bin, as an array (places, features, bins, 2)."""
    out, start, wy = np.empty((places, len(x), bins, 2)), place * bins, w * y
    for i, column in enumerate(x):
        cell = start + column
        out[:, i, :, 0] = np.bincount(cell, w, places * bins).reshape(places, bins)
        out[:, i, :, 1] = np.bincount(cell, wy, places * bins).reshape(places, bins)
    return out


def best_splits(found: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """(feature, last bin on the left, rows on the left, on the right, mean) of each place; feature -1: no split helps."""
    left = found.cumsum(axis=2)
    every = left[:, :, -1:, :]
    right = every - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[..., 1] ** 2 / left[..., 0] + right[..., 1] ** 2 / right[..., 0]
        before = every[:, 0, 0, 1] ** 2 / every[:, 0, 0, 0]
        mean = every[:, 0, 0, 1] / every[:, 0, 0, 0]
    gain[(left[..., 0] < min_leaf) | (right[..., 0] < min_leaf)] = -np.inf
    flat = gain.reshape(len(gain), -1)
    at, rows = flat.argmax(axis=1), np.arange(len(flat))
    feature, cut = np.divmod(at, found.shape[2])
    helps = flat[rows, at] > before * (1 + ROUNDING)
    return np.where(helps, feature, -1), cut, left[rows, feature, cut, 0], right[rows, feature, cut, 0], mean


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, asked: np.ndarray, bins: int, min_leaf: int, depth: int) -> np.ndarray:
    """Grow a tree on the rows ``x`` (features first) level by level; returns its values for the rows ``asked``."""
    value, waiting = np.zeros(asked.shape[1]), np.arange(asked.shape[1])
    place, target, places = np.zeros(len(y), np.int64), np.zeros(len(waiting), np.int64), 1
    for level in range(depth + 1):
        feature, cut, _, _, mean = best_splits(histograms(place, x, y, w, places, bins), min_leaf)
        value[waiting] = mean[target]
        split = feature >= 0
        if level == depth or not split.any():
            break
        first = 2 * (np.cumsum(split) - 1)

        def descend(rows, at):
            return first[at] + (rows[feature[at], np.arange(len(at))] > cut[at])

        keep, go = split[place], split[target]
        x, y, w, place = x[:, keep], y[keep], w[keep], place[keep]
        asked, waiting, target = asked[:, go], waiting[go], target[go]
        place, target, places = descend(x, place), descend(asked, target), 2 * int(split.sum())
    return value


class Tops:
    """The upper nodes of all trees: those split across the cluster, and their children."""

    def __init__(self, trees: int, rows: int):
        self.feature, self.cut, self.child = (np.full(trees, -1) for _ in range(3))
        self.tree, self.depth, self.rows = np.arange(trees), np.zeros(trees, int), np.full(trees, float(rows))
        self.leaf = np.full(trees, np.nan)  # the mean of nodes that no split helps

    def split(self, node: int, feature: int, cut: int, rows: list[float]) -> None:
        self.feature[node], self.cut[node], self.child[node] = feature, cut, len(self.feature)
        for name, new in (("feature", [-1, -1]), ("cut", [-1, -1]), ("child", [-1, -1]), ("rows", rows), ("leaf", [np.nan] * 2),
                          ("tree", [self.tree[node]] * 2), ("depth", [self.depth[node] + 1] * 2)):
            setattr(self, name, np.append(getattr(self, name), new))

    def reached(self, x: np.ndarray, tree: int) -> np.ndarray:
        """The lowest of these nodes that each row gets to."""
        node, every = np.full(x.shape[1], tree), np.arange(x.shape[1])
        while (inner := self.feature[node] >= 0).any():
            node = np.where(inner, self.child[node] + (x[self.feature[node], every] > self.cut[node]), node)
        return node


def _packed(rows: DataFrame, features: list[str], cuts: list[np.ndarray]) -> DataFrame:
    """Rows in blocks of arrays: bins of the features, outcome, key, and the number of rows to be predicted (else -1)."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def block() -> pd.DataFrame:
            x = np.concatenate([b[0] for b in held], axis=1)
            return pd.DataFrame({"x": [x.tobytes()], **{name: [np.concatenate([b[i] for b in held]).tobytes()]
                                                        for i, name in enumerate(["y", "key", "row"], 1)}})
        for pdf in batches:
            x = np.array([np.searchsorted(c, pdf[f].to_numpy(float)) for f, c in zip(features, cuts)], np.uint8)
            held.append((x, pdf["_y"].to_numpy(float), pdf["_key"].to_numpy(np.int64), pdf["_row"].to_numpy(np.int64)))
            size += len(pdf)
            if size >= BLOCK_ROWS:
                yield block()
                held, size = [], 0
        if size:
            yield block()

    return rows.mapInPandas(pack, "x binary, y binary, key binary, row binary")


def _blocks(batches: Iterator[pd.DataFrame], features: int):
    for pdf in batches:
        for x, y, key, row in zip(pdf["x"], pdf["y"], pdf["key"], pdf["row"]):
            yield (np.frombuffer(x, np.uint8).reshape(features, -1), np.frombuffer(y), np.frombuffer(key, np.uint64),
                   np.frombuffer(row, np.int64))


def forest_predictions(train: DataFrame, test: DataFrame, features: list[str], label: str, trees: int, min_leaf: int,
                       max_depth: int = 30, bins: int = 64, seed: int = 0, task_rows: int = 1_000_000) -> DataFrame:
    """``test`` with the mean ``prediction`` of trees grown on bootstrap samples of ``train``.

    A split puts at least ``min_leaf`` sampled rows on either side and lies at one of ``bins`` - 1 quantiles of a
    feature.  A node with more than ``task_rows`` rows is split by sums over the cluster.  Where that
    happens does not change the trees, nor does the order or partitioning of the rows.
    """
    test = stage(test.withColumn("_row", F.monotonically_increasing_id()), "forest_questions")
    found = train.approxQuantile(features, [i / bins for i in range(1, bins)], 0.1 / bins)
    cuts, k = [np.unique(c) for c in found], len(features)
    known = train.select(*features, F.col(label).cast("double").alias("_y"), F.xxhash64(*train.columns).alias("_key"), F.lit(-1).cast("long").alias("_row"))
    asked = test.select(*features, F.lit(0.0).alias("_y"), F.lit(0).cast("long").alias("_key"), "_row")
    blocks = stage(_packed(known.unionByName(asked), features, cuts), "forest_rows")
    tops = Tops(trees, train.count())

    while len(large := np.flatnonzero((tops.feature < 0) & np.isnan(tops.leaf) & (tops.rows > task_rows) & (tops.depth < max_depth))):
        place = np.full(len(tops.feature), -1)
        place[large] = np.arange(len(large))

        def measure(batches, tops=tops, place=place, large=large):
            total = np.zeros((len(large), k, bins, 2))
            for x, y, key, row in _blocks(batches, k):
                for tree in np.unique(tops.tree[large]).tolist():
                    w, at = draws(key, tree, seed), place[tops.reached(x, tree)]
                    use, own = (w > 0) & (at >= 0) & (row < 0), np.flatnonzero(tops.tree[large] == tree)
                    total[own] += histograms(at[use] - own[0], x[:, use], y[use], w[use], own[-1] - own[0] + 1, bins)[own - own[0]]
            yield pd.DataFrame({"node": large, "sums": [one.tobytes() for one in total]})

        def choose(pdf):
            total = sum(np.frombuffer(one).reshape(1, k, bins, 2) for one in pdf["sums"])
            return pd.DataFrame([[pdf["node"][0], *(v[0] for v in best_splits(total, min_leaf))]],
                                columns=["node", "feature", "cut", "left", "right", "mean"])

        splits = blocks.mapInPandas(measure, "node long, sums binary").groupBy("node").applyInPandas(
            choose, "node long, feature long, cut long, left double, right double, mean double")
        for node, feature, cut, left, right, mean in sorted(splits.collect()):
            if feature < 0:
                tops.leaf[node] = mean
            else:
                tops.split(node, feature, cut, [left, right])

    def deal(batches):
        for x, y, key, row in _blocks(batches, k):
            for tree in range(trees):
                w, node = draws(key, tree, seed), tops.reached(x, tree)
                use = np.flatnonzero((row >= 0) | ((w > 0) & np.isnan(tops.leaf[node])))
                use = use[np.argsort(node[use], kind="stable")]
                nodes, starts = np.unique(node[use], return_index=True)
                pieces = [(use[a:b][row[use[a:b]] < 0], use[a:b][row[use[a:b]] >= 0]) for a, b in zip(starts, [*starts[1:], len(use)])]
                yield pd.DataFrame({"node": nodes, **{name: [values[..., piece[i]].tobytes() for piece in pieces] for name, values, i in (
                    ("x", x, 0), ("y", y, 0), ("w", w, 0), ("asked", x, 1), ("row", row, 1))}})

    def finish(pdf):
        def joined(name, kind):
            return np.concatenate([np.frombuffer(one, kind) for one in pdf[name]])

        def table(name):
            return np.concatenate([np.frombuffer(one, np.uint8).reshape(k, -1) for one in pdf[name]], axis=1)

        node, row = pdf["node"][0], joined("row", np.int64)
        if not len(row):
            return pd.DataFrame({"_row": row, "prediction": np.zeros(0)})
        value = tops.leaf[node] if not np.isnan(tops.leaf[node]) else grow(
            table("x"), joined("y", float), joined("w", np.uint8), table("asked"), bins, min_leaf, max_depth - tops.depth[node])
        return pd.DataFrame({"_row": row, "prediction": value})

    # A few nodes for each task, however many there are.
    dealt = blocks.mapInPandas(deal, "node long, x binary, y binary, w binary, asked binary, row binary").repartition(
        -(-int((tops.feature < 0).sum()) // 6), "node")
    values = dealt.groupBy("node").applyInPandas(
        finish, "_row long, prediction double").groupBy("_row").agg(F.avg("prediction").alias("prediction"))
    return test.join(values, "_row").drop("_row")
