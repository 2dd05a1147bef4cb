"""Gradient-boosted trees with logistic loss, fitted for many sets of training rows at once.

Every feature is cut into bins at quantiles of the training rows. For each level of a tree, the loss's first and
second derivatives are summed by node, feature and bin, and the sums decide the splits.

A large set of rows stays spread over the cluster as blocks of bin numbers. One job makes the sums of a level, and only
they reach the driver. All large sets go through the same jobs, so several folds take about as many jobs as one.
A set that one task can hold is fitted there, without a job for each level.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value

ship_by_value(__name__)

BINS = 32
#: Penalty on a leaf's squared value, and the least sum of second derivatives on each side of a split.
L2 = 1.0
MIN_WEIGHT = 1.0
TREE_COLUMNS = "tree int, features array<int>, thresholds array<double>, weights array<double>, leaves array<double>"
#: Rows that one task may hold, at a byte per feature. Larger sets are spread over all tasks.
ROWS_PER_TASK = 1_200_000


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees: in each row, the split features and thresholds and all nodes' weights by level, then the leaves.

    The first tree is a constant, the log-odds of the training rows. A node that isn't split sends all rows left.
    """

    features: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    leaves: np.ndarray

    def steps(self, x: np.ndarray):
        """What each tree adds to the log-odds of the rows of ``x``."""
        rows = np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            at = np.zeros(len(x), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                at = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
            yield leaves[at - len(features)]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add rawPrediction (log-odds) and probability of both outcomes to rows with a ``features`` vector."""

        @F.arrow_udf("double")
        def log_odds(features: pa.Array) -> pa.Array:
            return pa.array(sum(self.steps(_matrix(features)), np.zeros(len(features))))

        scored = rows.withColumn("_margin", log_odds(vector_to_array("features")))
        p = 1 / (1 + F.exp(-F.col("_margin")))
        pair = lambda no, yes: array_to_vector(F.array(no, yes))
        return scored.withColumns({"rawPrediction": pair(-F.col("_margin"), F.col("_margin")), "probability": pair(1 - p, p)}).drop("_margin")

    def losses(self, rows: DataFrame) -> list[float]:
        """Log loss on labelled rows of the model cut after each of its trees."""

        def add_up(batches):
            total, n = np.zeros(len(self.leaves)), 0
            for b in batches:
                margin, sign = np.zeros(b.num_rows), 1 - 2 * b.column("label").to_numpy()
                for i, step in enumerate(self.steps(_matrix(b.column("x")))):
                    margin += step
                    total[i] += np.logaddexp(0, sign * margin).sum()
                n += b.num_rows
            yield pa.RecordBatch.from_pydict({"tree": np.arange(len(total), dtype=np.int32), "loss": total, "n": np.full(len(total), n)})

        sums = rows.select(vector_to_array("features").alias("x"), "label").mapInArrow(add_up, "tree int, loss double, n bigint")
        found = sums.groupBy("tree").agg((F.sum("loss") / F.sum("n")).alias("loss")).orderBy("tree").collect()
        return [r.loss for r in found[1:]]

    def write(self) -> MLWriter:
        return _Writer(self)


class _Writer(MLWriter):
    """Saves the trees as a table with one row per tree."""

    def __init__(self, model: BoostedTrees):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        rows = [(i, *(a.tolist() for a in tree)) for i, tree in enumerate(zip(m.features, m.thresholds, m.weights, m.leaves))]
        self.sparkSession.createDataFrame(rows, TREE_COLUMNS).coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> BoostedTrees:
    rows = spark.read.parquet(path).orderBy("tree").collect()
    return BoostedTrees(*[np.array([r[c] for r in rows]) for c in ("features", "thresholds", "weights", "leaves")])


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _pack(bins: list[np.ndarray]) -> np.ndarray:
    """One block of bins and labels. Rows come in any order, but samples are drawn by place, so they are sorted."""
    block = np.hstack(bins)
    return np.ascontiguousarray(block[:, np.lexsort(block)])


def _binned(x: np.ndarray, y: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([*(np.searchsorted(c, v, "left").astype(np.uint8) for c, v in zip(cuts, x.T)), y.astype(np.uint8)])


class _Block:
    """A task's rows of one set: the bins of each feature, the labels and the log-odds so far.

    Where a block stays in its task, the rows' derivatives and nodes are kept from one level of a tree to the next.
    """

    def __init__(self, number: int, bins: np.ndarray, label: np.ndarray, margin: np.ndarray):
        self.number, self.bins, self.label, self.margin = number, bins, label, margin
        self.at, self.level, self.drawn = np.zeros(len(label), np.int64), 0, None

    def draw(self, share: float, seed: tuple) -> None:
        """Both derivatives of the loss, zero for rows outside the tree's sample."""
        if self.drawn != seed:
            p = 1 / (1 + np.exp(-self.margin.astype(np.float64)))
            drawn = np.random.default_rng(seed).random(len(p), np.float32) < share
            self.first, self.second, self.drawn = (self.label - p) * drawn, p * (1 - p) * drawn, seed

    def descend(self, features: np.ndarray, last: np.ndarray, level: int) -> None:
        """Move every row down to a level of the tree. Nodes are numbered by level from the root."""
        rows = np.arange(len(self.at))
        for _ in range(self.level, level):
            self.at = 2 * self.at + 1 + (self.bins[features[self.at], rows] > last[self.at])
        self.level = level

    def sums(self, sampled: np.ndarray, nodes: int) -> np.ndarray:
        """Both derivatives' sums by sampled feature, node and bin."""
        total = np.empty((2, len(sampled), nodes * BINS))
        node = (self.at - (nodes - 1)) * BINS
        for i, f in enumerate(sampled):
            index = node + self.bins[f]
            total[0, i], total[1, i] = np.bincount(index, self.first, nodes * BINS), np.bincount(index, self.second, nodes * BINS)
        return total.reshape(2, len(sampled), nodes, BINS)


def _packed(rows: DataFrame, cuts: dict[int, list[np.ndarray]]) -> DataFrame:
    """Per partition and set: the bins of each feature and the labels, as bytes."""

    def pack(batches):
        parts = {}
        for b in batches:
            sets, x, y = b.column("set").to_numpy(), _matrix(b.column("x")), b.column("label").to_numpy()
            for s in np.unique(sets).tolist():
                parts.setdefault(s, []).append(_binned(x[sets == s], y[sets == s], cuts[s]))
        for s, found in sorted(parts.items()):
            yield pa.RecordBatch.from_pydict({"set": pa.array([s], pa.int32()), "block": pa.array([_pack(found).tobytes()], pa.binary())})

    return rows.mapInArrow(pack, "set int, block binary")


def _unpacked(block: bytes, width: int) -> np.ndarray:
    return np.frombuffer(block, np.uint8).reshape(width + 1, -1)


def _started(number: int, packed: np.ndarray, start: float) -> _Block:
    return _Block(number, packed[:-1], packed[-1], np.full(packed.shape[1], start, np.float32))


def _sums(level: int, sampled: np.ndarray, trees: dict, share: float, seed: tuple):
    """A function of a task's blocks that sums both derivatives by node, sampled feature and bin."""

    def of_task(task, blocks):
        for block in blocks:
            block.draw(share, (*seed, task))
            block.descend(*trees[block.number], level)
            yield block.number, block.sums(sampled, 1 << level)

    return of_task


def _best_splits(total: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node: the best feature's place, the last bin that goes left, and both derivatives' sums on the left and overall."""
    left = total.cumsum(axis=3)
    whole = left[:, :, :, -1:]
    score = lambda s: s[0] ** 2 / (s[1] + L2)
    gain = score(left) + score(whole - left) - score(whole)
    gain = np.where((left[1] >= MIN_WEIGHT) & (whole[1] - left[1] >= MIN_WEIGHT), gain, 0.0)
    gain = gain.transpose(1, 0, 2).reshape(total.shape[2], -1)
    best = np.where(gain.max(axis=1) > 1e-6, gain.argmax(axis=1), BINS - 1)
    feature, last = best // BINS, best % BINS
    nodes = np.arange(len(best))
    return feature, last, left[:, feature, nodes, last], whole[:, 0, :, 0]


@dataclass(frozen=True)
class _Settings:
    trees: int
    depth: int
    rate: float
    row_share: float
    feature_share: float
    seed: int
    checkpoint_every: int


def _grow(how: _Settings, cuts: dict[int, list[np.ndarray]], start: dict[int, float], run, add) -> dict[int, BoostedTrees]:
    """The models of some sets. ``run`` applies a function to all blocks, and ``add`` replaces each block by a function of it."""
    splits, nodes = (1 << how.depth) - 1, (2 << how.depth) - 1
    found = {s: [(np.zeros(splits, int), np.full(splits, np.inf), np.ones(nodes), np.full(splits + 1, b))] for s, b in start.items()}
    width = len(next(iter(cuts.values())))
    for tree in range(how.trees):
        sampled = np.sort(np.random.default_rng((how.seed, tree)).permutation(width)[: ceil(how.feature_share * width)])
        now = {s: (np.zeros(splits, np.int64), np.full(splits, BINS - 1)) for s in start}
        weights, leaves = {s: np.zeros(nodes) for s in start}, {}
        for level in range(how.depth):
            totals = {}
            for s, total in run(_sums(level, sampled, now, how.row_share, (how.seed, tree))):
                totals[s] = totals[s] + total if s in totals else total
            own = slice((1 << level) - 1, (2 << level) - 1)
            for s, total in totals.items():
                feature, last, left, whole = _best_splits(total)
                now[s][0][own], now[s][1][own] = sampled[feature], last
                weights[s][own] = whole[1]
                if level == how.depth - 1:
                    sides = np.stack([left, whole - left], axis=2).reshape(2, -1)
                    leaves[s], weights[s][splits:] = how.rate * sides[0] / (sides[1] + L2), sides[1]
        for s, (features, last) in now.items():
            thresholds = [cuts[s][f][b] if b < len(cuts[s][f]) else np.inf for f, b in zip(features, last)]
            found[s].append((features, np.array(thresholds), weights[s], leaves[s]))
        add(_grown(now, leaves, how.depth), tree + 1)
    return {s: BoostedTrees(*map(np.array, zip(*own))) for s, own in found.items()}


def _fit_small(rows: DataFrame, how: _Settings, cuts: dict, start: dict) -> dict[int, BoostedTrees]:
    """Models of sets that a task can hold, one task per set. Only bins and labels are sent there."""

    def one(found: tuple) -> tuple:
        s, blocks = found
        state = [_started(s, _pack([_unpacked(b, len(cuts[s])) for b in blocks]), start[s])]

        def add(grown, _):
            state[0] = grown(state[0])

        m = _grow(how, {s: cuts[s]}, {s: start[s]}, lambda sums: sums(0, state), add)[s]
        return s, (m.features, m.thresholds, m.weights, m.leaves)

    # A partition for each set, so that no task fits two of them while others have none.
    place = {s: i for i, s in enumerate(cuts)}
    blocks = _packed(rows, cuts).rdd.map(lambda r: (r.set, bytes(r.block))).groupByKey(len(place), place.get)
    return {s: BoostedTrees(*trees) for s, trees in blocks.map(one).collect()}


def _fit_large(rows: DataFrame, how: _Settings, cuts: dict, start: dict) -> dict[int, BoostedTrees]:
    """Models of sets spread over the cluster, with one job for each level of a tree."""
    packed = _packed(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism), cuts)
    blocks = packed.rdd.map(lambda r: _started(r.set, _unpacked(r.block, len(cuts[r.set])), start[r.set]))
    states = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]

    def run(sums):
        found = states[-1].mapPartitionsWithIndex(sums).collect()
        # The blocks before the last tree have served to make the present ones.
        while len(states) > 1:
            states.pop(0).unpersist()
        return found

    def add(grown, trees):
        states.append(states[-1].map(grown).persist(StorageLevel.MEMORY_AND_DISK))
        if how.checkpoint_every > 0 and trees % how.checkpoint_every == 0:
            states[-1].checkpoint()

    found = _grow(how, cuts, start, run, add)
    for state in states:
        state.unpersist()
    return found


def fit(
    trains: list[DataFrame], trees: int, depth: int, rate: float, row_share: float = 1.0, feature_share: float = 1.0, seed: int = 0, checkpoint_every: int = 50
) -> list[BoostedTrees]:
    """One model per table of training rows (``features`` vector, ``label`` 0 or 1).

    Each tree is fitted to a sample of the rows and of the features. ``rate`` shrinks what every tree adds. The running
    log-odds of large sets are saved to the checkpoint folder every few trees, or never if ``checkpoint_every`` isn't positive.
    """
    how = _Settings(trees, depth, rate, row_share, feature_share, seed, checkpoint_every)
    parts = [t.select(F.lit(i).alias("set"), vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label")) for i, t in enumerate(trains)]
    rows = reduce(DataFrame.union, parts)
    width = len(rows.first().x)
    shares = F.array(*[F.lit(i / BINS) for i in range(2, BINS)])
    lows = F.array(*[F.min(F.col("x")[f]) for f in range(width)])
    quantiles = [F.percentile_approx(F.col("x")[f], shares, 1000) for f in range(width)]
    about = rows.groupBy("set").agg(F.count("*").alias("n"), F.avg("label").alias("share"), F.array(*quantiles).alias("cuts"), lows.alias("lows")).collect()
    # The least value has a bin of its own, so that a stand-in for missing values can always be split off.
    cuts = {r.set: [np.unique([low, *inner]) for low, inner in zip(r.lows, r.cuts)] for r in about}
    share = {r.set: min(max(r.share, 1e-6), 1 - 1e-6) for r in about}
    start = {s: float(np.log(p / (1 - p))) for s, p in share.items()}
    found = {}
    for large in (False, True):
        own = [r.set for r in about if (r.n > ROWS_PER_TASK) == large]
        if own:
            some = rows.where(F.col("set").isin(*own)), how, {s: cuts[s] for s in own}, {s: start[s] for s in own}
            found |= _fit_large(*some) if large else _fit_small(*some)
    return [found[s] for s in range(len(trains))]


def _grown(trees: dict, leaves: dict, depth: int):
    """A function that adds a tree's leaves to the log-odds of a block."""

    def add(block: _Block) -> _Block:
        block.descend(*trees[block.number], depth)
        own = leaves[block.number]
        return _Block(block.number, block.bins, block.label, block.margin + own.astype(np.float32)[block.at - (len(own) - 1)])

    return add
