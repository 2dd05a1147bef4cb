"""Walk-forward learners: per-fold feature statistics, logistic regression, boosted trees, calibration.

Everything fitted is fitted per fold on that fold's training seasons only. The
statistics of all folds come from one distributed aggregation: each season is
summarised once (sums and value counts per feature), and the summaries are
cumulated through the small fold table, so no game row is copied per fold.
Only those statistics and the fitted parameters reach the driver.

Folds are independent Spark jobs, so they are submitted concurrently from a
bounded thread pool; MLlib distributes each fit over the cluster. Boosted trees
take many jobs each, so their folds are fitted together.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.operators import boosting
from courtcast.sources import storage
from courtcast.sources.schemas import FEATURES

# Stand-in for a missing feature value in tree models: it lies below every real feature,
# so missing values go left at each split, and a split can tell them from all others.
MISSING = -1.0e6

BOOSTED_PARAMS = dict(
    maxIter=400,
    maxDepth=4,
    stepSize=0.05,
    subsamplingRate=0.8,
    featureSamplingRate=0.8,
    seed=20240601,
    checkpointInterval=50,
)


# Equal-width bins used to narrow an exact median down to the values around the middle ranks.
MEDIAN_BINS = 4096
# Distinct values that one task may put in order for a median.
MEDIAN_CROWD = 1_000_000


def feature_values(frame: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per (game, feature): season, feature name and value (NULL kept)."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return frame.select("season", F.inline(pairs))


def feature_stats(frame: DataFrame, groups: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Imputation and scaling statistics per (group, feature) over the group's seasons.

    ``groups`` maps ``test_season`` (any group label) to the seasons it trains on.
    median is exact (mean of the two middle values for an even count); mean and std
    (population) are of the values after NULLs are replaced by the median.
    """
    vals = feature_values(frame, features)
    per_season = vals.groupBy("season", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count("value").alias("k"),
        F.avg("value").alias("m"),
        F.var_pop("value").alias("v"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    g = F.broadcast(groups.select("test_season", "season"))
    # Central sums of the seasons are combined around the group's mean, which stays exact for nearly constant features.
    seasons = g.join(per_season, "season")
    group = Window.partitionBy("test_season", "feature")
    centre = F.sum(F.col("k") * F.col("m")).over(group) / F.sum("k").over(group)
    sums = seasons.withColumn("centre", centre).groupBy("test_season", "feature").agg(
        F.sum("n").alias("n_train"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("k").alias("k"),
        F.first("centre").alias("centre"),
        F.sum(F.col("k") * (F.col("v") + (F.col("m") - F.col("centre")) * (F.col("m") - F.col("centre")))).alias("spread"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    # Values are counted where they are read: sending them to other tasks would take many times the table's size.
    known = vals.filter(F.col("value").isNotNull()).join(g, "season").select("test_season", "feature", "value", F.lit(1).cast("bigint").alias("c"))
    med = exact_medians(known, ["test_season", "feature"])
    out = sums.join(med, ["test_season", "feature"], "left")
    n = F.col("n_train").cast("double")
    missing, median, constant = F.col("n_missing"), F.col("median"), F.col("low") == F.col("high")
    mean = F.when(constant, F.col("low")).otherwise((F.col("k") * F.col("centre") + missing * median) / n)
    off = lambda c: (c - mean) * (c - mean)
    var = (F.col("spread") + F.col("k") * off(F.col("centre")) + missing * off(median)) / n
    return out.select(
        "test_season",
        "feature",
        F.col("n_train").cast("long").alias("n_train"),
        F.col("n_missing").cast("long").alias("n_missing"),
        "median",
        F.when(F.col("median").isNotNull(), mean).alias("mean"),
        F.when(F.col("median").isNotNull(), F.when(constant, F.lit(0.0)).otherwise(F.sqrt(var))).alias("std"),
    )


def _holds_middle(count: str) -> list[Column]:
    """Whether a row holds the lower and the upper middle one of ``m`` values, if ``upto`` counts all up to its last."""
    ranks = F.floor((F.col("m") + 1) / 2), F.floor(F.col("m") / 2) + 1
    return [(F.col("upto") - F.col(count) < rank) & (F.col("upto") >= rank) for rank in ranks]


def _middle_bins(part_counts: DataFrame, group: list[str], bins: int) -> DataFrame:
    """The counts of the one or two bins per group that hold the middle ranks.

    ``part_counts`` has (group..., before, m, value, c): ``before`` counts the group's values below this part of
    it, ``m`` all its values. Each part is cut into ``bins`` equal-width bins between its own least and greatest value.
    """
    part = [*group, "before"]
    ends = part_counts.groupBy(*part).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # Halves keep the width of the widest range finite.
    share = (F.col("value") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
    b = F.when(F.col("hi") > F.col("lo"), F.least(F.floor(share * F.lit(bins)), F.lit(bins - 1)))
    binned = part_counts.join(F.broadcast(ends), part).withColumn("bin", F.coalesce(b, F.lit(0)).cast("int"))
    per_bin = binned.groupBy(*part, "bin").agg(F.sum("c").alias("cb"), F.first("m").alias("m"))
    upto = F.col("before") + F.sum("cb").over(Window.partitionBy(*part).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    lower, upper = _holds_middle("cb")
    needed = per_bin.withColumn("upto", upto).filter(lower | upper)
    needed = needed.select(*part, "bin", (F.col("upto") - F.col("cb")).alias("below"))
    return binned.join(F.broadcast(needed), [*part, "bin"]).select(*group, F.col("below").alias("before"), "m", "value", "c")


def exact_medians(value_counts: DataFrame, group: list[str], bins: int = MEDIAN_BINS, crowd: int = MEDIAN_CROWD) -> DataFrame:
    """Exact median per group from (group..., value, c) counts, in which a value may have several rows.

    A single window over all of a group's distinct values would put a continuous feature's whole history in
    one task. Instead, values are counted into bins, and only the one or two bins with the middle ranks are kept.
    A few huge values can crowd nearly all others into one bin, so such a bin is cut again, between its own ends,
    until no task orders more than ``crowd`` distinct values. Only the rows of those bins ever change tasks.
    """
    spark = value_counts.sparkSession
    total = value_counts.groupBy(*group).agg(F.sum("c").alias("m"))
    middle = value_counts.join(F.broadcast(total), group).select(*group, F.lit(0).cast("bigint").alias("before"), "m", "value", "c")
    while True:
        kept = _middle_bins(middle, group, bins).groupBy(*group, "before", "m", "value").agg(F.sum("c").alias("c"))
        middle = storage.materialize(kept, spark, "median_bins")
        most = middle.groupBy(*group, "before").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
        if (most or 0) <= crowd:
            break
    in_order = Window.partitionBy(*group, "before").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranks = middle.withColumn("upto", F.col("before") + F.sum("c").over(in_order))
    lower, upper = [F.max(F.when(holds, F.col("value"))) for holds in _holds_middle("c")]
    return ranks.groupBy(*group).agg(((lower + upper) / 2).alias("median"))


def approx_feature_medians(frame: DataFrame, groups: DataFrame, accuracy: int = 1000,
                           features: list[str] = FEATURES) -> DataFrame:
    """Approximate medians per (group, feature): rank error at most n_values / accuracy."""
    vals = feature_values(frame, features)
    rows = vals.join(F.broadcast(groups.select("test_season", "season")), "season")
    agg = rows.groupBy("test_season", "feature").agg(
        F.count("value").alias("n_values"), F.percentile_approx("value", 0.5, accuracy).alias("median")
    )
    return agg


@dataclass
class Scaling:
    """Per-feature (median, mean, std) used to impute and standardise one fold."""

    stats: dict = field(default_factory=dict)

    def columns(self, features: list[str] = FEATURES) -> list[Column]:
        out = []
        for f in features:
            med, mean, std = self.stats.get(f, (None, None, None))
            if med is None or std is None or std == 0 or (isinstance(std, float) and math.isnan(std)):
                out.append(F.lit(0.0).alias(f))
            else:
                x = F.coalesce(F.col(f).cast("double"), F.lit(float(med)))
                out.append(((x - F.lit(float(mean))) / F.lit(float(std))).alias(f))
        return out


def collect_scalings(stats: DataFrame) -> dict[str, Scaling]:
    """Bring the (groups x features) statistics table to the driver as one Scaling per group."""
    out: dict[str, Scaling] = {}
    for r in stats.collect():
        out.setdefault(r.test_season, Scaling()).stats[r.feature] = (r.median, r.mean, r.std)
    return out


def _assemble(df: DataFrame, cols: list[Column], features: list[str], keep: list[str]) -> DataFrame:
    projected = df.select(*keep, *cols)
    return VectorAssembler(inputCols=features, outputCol="features").transform(projected)


def tree_inputs(df: DataFrame, features: list[str] = FEATURES, keep: list[str] | None = None) -> DataFrame:
    """Raw features for tree models, with MISSING in place of NULL."""
    keep = keep or []
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(MISSING)).alias(f) for f in features]
    return _assemble(df, cols, features, keep)


def scaled_inputs(df: DataFrame, scaling: Scaling, features: list[str] = FEATURES, keep: list[str] | None = None) -> DataFrame:
    return _assemble(df, scaling.columns(features), features, keep or [])


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("home_win").cast("double"))


def positive_probability(scored: DataFrame, col: str = "probability") -> Column:
    return vector_to_array(F.col(col)).getItem(1)


def fit_logistic(train: DataFrame, n_train: int, max_iter: int = 1000, c: float = 1.0):
    """L2 logistic regression minimising sum(log loss) + ||w||^2 / (2C), intercept unpenalised.

    MLlib minimises mean(log loss) + regParam * ||w||^2 / 2, hence regParam = 1 / (C n).
    """
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-8,
    )
    # Few, even partitions keep the many passes over the rows short.
    return lr.fit(train.select("features", "label").hint("rebalance"))


def fit_ridge(train: DataFrame, target: str):
    """Linear regression minimising sum(squared error) / 2 + ||w||^2 / 2, intercept unpenalised.

    MLlib divides the target by its deviation but not the penalty, so it minimises
    mean(squared error) / 2 + regParam / deviation * ||w||^2 / 2.
    """
    n, deviation = train.agg(F.count(F.lit(1)), F.stddev_pop(target)).first()
    ridge = LinearRegression(labelCol=target, regParam=(deviation or 0.0) / max(n, 1), standardization=False, solver="normal", maxIter=1000, tol=1e-12)
    return ridge.fit(train)


def fit_boosted_folds(trains: list[DataFrame], **overrides) -> list[boosting.BoostedTrees]:
    """One boosted model per table of training rows, all fitted in the same Spark jobs."""
    p = BOOSTED_PARAMS | overrides
    return boosting.fit(
        trains, p["maxIter"], p["maxDepth"], p["stepSize"], p["subsamplingRate"], p["featureSamplingRate"], p["seed"], p["checkpointInterval"]
    )


def fit_boosted(train: DataFrame, **overrides) -> boosting.BoostedTrees:
    return fit_boosted_folds([train], **overrides)[0]


def fit_isotonic(calib: DataFrame):
    """Non-decreasing least-squares map from raw p to the outcome (interpolates, clamps outside the range)."""
    return IsotonicRegression(featuresCol="p_raw", labelCol="label", predictionCol="p_cal", isotonic=True).fit(calib)


def fit_sigmoid(calib: DataFrame, n_calib: int, c: float = 1.0):
    """One-input L2 logistic fit on the raw probability (not its logit)."""
    va = VectorAssembler(inputCols=["p_raw"], outputCol="pvec")
    lr = LogisticRegression(
        featuresCol="pvec",
        labelCol="label",
        probabilityCol="cal_prob",
        rawPredictionCol="cal_raw",
        predictionCol="cal_pred",
        regParam=1.0 / (c * max(n_calib, 1)),
        standardization=False,
        maxIter=1000,
        tol=1e-8,
    )
    return va, lr.fit(va.transform(calib))


def run_folds(tasks, fn, max_workers: int = 8):
    """Run independent per-fold jobs concurrently; each submits its own Spark jobs."""
    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as ex:
        return list(ex.map(fn, tasks))
