"""Exact additive attributions of a boosted-tree model's log-odds (path-dependent tree Shapley values).

For one tree, the expected output given the features in a set S follows x on
splits of features in S and weights both branches by their training cover on the
others. That value function is a sum over leaves of products, one factor per
feature on the leaf's path: ``o_j`` (1 if x satisfies every split on j along the
path) when j is in S, else ``z_j`` (the product of cover fractions of those
splits). The Shapley value of a product game has a closed form, so feature i
receives, per leaf with path features U,

    v * sum over S in U\\{i} of |S|! (|U|-|S|-1)! / |U|! * (o_i - z_i) * prod_S o_j * prod_rest z_j

and the base value is the cover-weighted mean leaf. A depth-4 tree has at most 4
features per path, so each leaf costs at most 4 x 8 vector operations per batch.

The fitted trees are read from the saved model (their size is bounded by
trees x 2^depth), broadcast, and applied to Arrow batches of games with
``mapInArrow``; the per-game work is spread over the cluster.
"""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from courtcast.operators import boosting

ship_by_value(__name__)

# Boosted trees add up to the log-odds themselves.
LOG_ODDS_SCALE = 1.0


def read_trees(spark: SparkSession, model_path: str) -> tuple[list[list[tuple]], list[float]]:
    """Nodes of every tree as (id, prediction, cover, left, right, feature, threshold), and the tree weights."""
    model = boosting.load(spark, model_path)
    trees = []
    for features, thresholds, weights, leaves in zip(model.features, model.thresholds, model.weights, model.leaves):
        nodes, open_nodes = [], [0]
        while open_nodes:
            i = open_nodes.pop()
            if i < len(features) and np.isfinite(thresholds[i]):
                nodes.append((i, 0.0, weights[i], 2 * i + 1, 2 * i + 2, int(features[i]), float(thresholds[i])))
                open_nodes += [2 * i + 1, 2 * i + 2]
                continue
            # Below a node that isn't split, all rows go left.
            leaf = i
            while leaf < len(features):
                leaf = 2 * leaf + 1
            nodes.append((i, float(leaves[leaf - len(features)]), weights[i], -1, -1, -1, 0.0))
        trees.append(nodes)
    return trees, [1.0] * len(trees)


def leaf_terms(nodes: list[tuple]) -> list[tuple[float, dict]]:
    """Per leaf: its value and, per path feature, (cover fraction z, [(threshold, goes_left), ...])."""
    by_id = {n[0]: n for n in nodes}
    out = []

    def walk(nid: int, path: dict):
        _, pred, cover, left, right, feat, thr = by_id[nid]
        if left < 0:
            out.append((pred, path))
            return
        for child, goes_left in ((left, True), (right, False)):
            frac = by_id[child][2] / cover if cover > 0 else 0.0
            z, conds = path.get(feat, (1.0, []))
            nxt = dict(path)
            nxt[feat] = (z * frac, conds + [(thr, goes_left)])
            walk(child, nxt)

    walk(0, {})
    return out


def compile_model(trees: list[list[tuple]], weights: list[float], scale: float = LOG_ODDS_SCALE):
    """Leaves of all trees with scaled values, and the model's base value."""
    leaves = []
    base = 0.0
    for nodes, w in zip(trees, weights):
        for value, path in leaf_terms(nodes):
            v = scale * w * value
            feats = sorted(path)
            zs = [path[f][0] for f in feats]
            conds = [path[f][1] for f in feats]
            base += v * float(np.prod(zs)) if zs else v
            leaves.append((v, feats, zs, conds))
    return leaves, base


def _coef(s: int, u: int) -> float:
    return factorial(s) * factorial(u - s - 1) / factorial(u)


def attributions(x: np.ndarray, leaves, n_features: int) -> np.ndarray:
    """(rows x features) attributions of the compiled model for the feature matrix ``x``."""
    phi = np.zeros((x.shape[0], n_features))
    for v, feats, zs, conds in leaves:
        u = len(feats)
        if u == 0:
            continue
        ones = []
        for f, cs in zip(feats, conds):
            o = np.ones(x.shape[0], dtype=bool)
            col = x[:, f]
            for thr, goes_left in cs:
                o &= (col <= thr) if goes_left else (col > thr)
            ones.append(o.astype(np.float64))
        for i in range(u):
            others = [j for j in range(u) if j != i]
            total = np.zeros(x.shape[0])
            for size in range(len(others) + 1):
                c = _coef(size, u)
                for subset in combinations(others, size):
                    term = np.full(x.shape[0], c)
                    for j in others:
                        term = term * (ones[j] if j in subset else zs[j])
                    total += term
            phi[:, feats[i]] += v * (ones[i] - zs[i]) * total
    return phi


def explain_games(
    games: DataFrame,
    features: list[str],
    leaves_broadcast,
    base_value: float,
    margin_col: str = "margin",
) -> DataFrame:
    """One row per (game, feature) with its attribution, the base value and the model's margin."""
    n = len(features)
    narrow = games.select("game_id", margin_col, *features)

    def run(batches):
        leaves = leaves_broadcast.value
        for b in batches:
            x = np.column_stack([b.column(f).to_numpy(zero_copy_only=False).astype(np.float64) for f in features]) \
                if b.num_rows else np.zeros((0, n))
            phi = attributions(x, leaves, n)
            rows = b.num_rows
            ids = np.repeat(np.array(b.column("game_id").to_pylist(), dtype=object), n)
            margins = np.repeat(b.column(margin_col).to_numpy(zero_copy_only=False).astype(np.float64), n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.string()),
                    pa.array(np.tile(np.array(features, dtype=object), rows), pa.string()),
                    pa.array(phi.reshape(-1), pa.float64()),
                    pa.array(np.full(rows * n, base_value), pa.float64()),
                    pa.array(margins, pa.float64()),
                ],
                names=["game_id", "feature", "value", "base_value", "margin"],
            )

    return narrow.mapInArrow(run, "game_id string, feature string, value double, base_value double, margin double")


def importance_audit(attr: DataFrame, leak_share: float = 0.5) -> DataFrame:
    """Features ranked by mean |attribution|, with their share and a dominance (possible leak) flag."""
    from pyspark.sql import Window

    m = attr.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs"))
    everything = Window.partitionBy()
    ranked = m.select(
        "feature",
        "mean_abs",
        (F.col("mean_abs") / F.sum("mean_abs").over(everything)).alias("share"),
        F.row_number().over(Window.orderBy(F.desc("mean_abs"), "feature")).cast("int").alias("rank"),
    )
    top = F.max(F.when(F.col("rank") == 1, F.col("share"))).over(everything)
    return ranked.withColumn("leak_flag", F.coalesce(top >= F.lit(leak_share), F.lit(False)))
