"""Model jobs: walk-forward learners, their reports, attributions and serving models.

The modelling table is built once, written partitioned by season (so each fold's
season filter prunes files, and lost executors re-read files instead of
recomputing the feature plan), and shared by every fold and model of a run.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from copy import copy
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions import scoring
from courtcast.operators import backtest, boosting, explain, learners, market, metrics, reports, serving
from courtcast.plans.features import model_frame_of
from courtcast.plans.inputs import Inputs
from courtcast.plans.ratings import team_states_frame
from courtcast.sources import schemas, storage
from courtcast.sources.schemas import FEATURES

PRED_COLUMNS = ["model", "game_id", "season", "home_win", "p"]
KEEP = ["game_id", "season", "game_date", "home_win"]
INPUT_TABLES = ["team_log", "player_log", "quotes", "home_flags", "teams", "matchups"]

_SHARED: dict = {}
_SHARED_LOCK = threading.Lock()


def clear_shared_runs() -> None:
    """Forget every shared walk-forward run, so the next job fits its models afresh."""
    with _SHARED_LOCK:
        _SHARED.clear()


def input_fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """(path, bytes, modification time) of every landed table, so changed inputs never reuse old fits."""
    sc = spark.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    out = []
    for name in INPUT_TABLES:
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            st = fs.getFileStatus(path)
            out.append((name, int(fs.getContentSummary(path).getLength()), int(st.getModificationTime())))
    return tuple(out)


def once(build: Callable) -> property:
    """A property of a run that is built once, even when several threads ask for it at the same time."""
    return property(lambda self: self.memo(build.__name__, lambda: build(self)))


class WalkForward:
    """Folds, the persisted modelling table and per-fold fits of one run."""

    def __init__(self, spark: SparkSession, data_dir: str, min_train: int = 3, features: list[str] | None = None):
        self.spark = spark
        # Boosted trees checkpoint their running predictions every few trees (400 trees are
        # otherwise replayed after a lost executor); point that at the shared folder.
        storage.ensure_checkpoint_dir(spark)
        self.t = Inputs(spark, data_dir)
        self.min_train = min_train
        self.features = list(features or FEATURES)
        self.plan = backtest.fold_plan(self.t.seasons, min_train)
        # A run on some of the features shares the tables and statistics of the run on all of them.
        self.whole = self
        self._memo: dict = {}
        self._locks: dict = {}
        self._lock = threading.Lock()

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str, min_train: int = 3, features: list[str] | None = None):
        """The session's walk-forward run over ``data_dir``: jobs of one session share its frame and fits.

        Keyed by application, input files (sizes and modification times), folds and features,
        so a fit is reused only for identical inputs and settings.
        """
        key = (
            spark.sparkContext.applicationId,
            data_dir.rstrip("/"),
            input_fingerprint(spark, data_dir),
            min_train,
            tuple(features or FEATURES),
        )
        with _SHARED_LOCK:
            if key not in _SHARED:
                _SHARED[key] = cls(spark, data_dir, min_train, features)
            return _SHARED[key]

    def with_features(self, features: list[str]) -> "WalkForward":
        """The same folds and modelling table, with models that read only ``features``."""
        if list(features) == self.features:
            return self

        def build():
            other = copy(self)
            other.features, other._memo, other._locks = list(features), {}, {}
            return other

        return self.memo(f"features/{','.join(features)}", build)

    def memo(self, name: str, build):
        """Compute ``build()`` once per run, even when several threads ask at the same time."""
        with self._lock:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._memo:
                self._memo[name] = build()
            return self._memo[name]

    @once
    def frame(self) -> DataFrame:
        if self.whole is not self:
            return self.whole.frame
        return storage.materialize(model_frame_of(self.t), self.spark, "model_frame", ["season"])

    def all_models(self) -> list[DataFrame]:
        """Out-of-fold predictions of every model; the learners' folds are fitted concurrently."""
        fitted = learners.run_folds(
            ["logistic", "boosted", "isotonic"],
            lambda m: self.logistic() if m == "logistic" else self.boosted() if m == "boosted" else self.calibrated(),
            max_workers=3,
        )
        return [self.base_rate(), self.elo()] + fitted

    @once
    def folds(self) -> DataFrame:
        return self.t.folds(self.min_train)

    @once
    def stats(self) -> DataFrame:
        if self.whole is not self and set(self.features) <= set(self.whole.features):
            return self.whole.stats.filter(F.col("feature").isin(self.features))
        stats = learners.feature_stats(self.frame, backtest.train_pairs(self.folds), self.features)
        return storage.materialize(stats, self.spark, "feature_stats")

    @once
    def scalings(self) -> dict:
        return learners.collect_scalings(self.stats)

    def train_rows(self, test_season: str) -> DataFrame:
        return labelled_rows(self.frame.filter(F.col("season") < test_season))

    def test_rows(self, test_season: str) -> DataFrame:
        return labelled_rows(self.frame.filter(F.col("season") == test_season))

    @once
    def fit_cut(self) -> dict:
        """Per fold, the (game_date, game_id) of the last 'fit' game of the time holdout."""
        if self.whole is not self:
            return self.whole.fit_cut
        hold = backtest.time_holdout(self.t.games, self.folds)
        fit = hold.filter(F.col("role") == "fit").join(self.t.games.select("game_id", "game_date"), "game_id")
        rows = fit.groupBy("test_season").agg(F.max(F.struct("game_date", "game_id")).alias("k")).collect()
        return {r.test_season: (r.k.game_date, r.k.game_id) for r in rows}

    def holdout_rows(self, test_season: str) -> tuple[DataFrame, DataFrame]:
        """A fold's training rows before and after the cut of the time holdout."""
        cut = F.struct(*[F.lit(x).alias(n) for x, n in zip(self.fit_cut[test_season], ("game_date", "game_id"))])
        early = F.struct("game_date", "game_id") <= cut
        rows = self.train_rows(test_season)
        return rows.filter(early), rows.filter(~early)

    def early_scaling(self, test_season: str) -> tuple[learners.Scaling, int]:
        """Scaling of the features on a fold's training games before the cut, and the number of these games."""
        if self.whole is not self and set(self.features) <= set(self.whole.features):
            return self.whole.early_scaling(test_season)
        return self.memo(f"early_scaling/{test_season}", lambda: scaling_of(self.holdout_rows(test_season)[0], self.features))

    def _predictions(self, model: str, parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(F.lit(model).alias("model"), "game_id", "season", "home_win", "p")

    def logistic(self) -> DataFrame:
        return self.memo("logistic", self._fit_logistic)

    def _fit_logistic(self) -> DataFrame:
        def fold(task):
            _, test, _ = task
            sc = self.scalings[test]
            train = learners.scaled_inputs(self.train_rows(test), sc, self.features, KEEP + ["label"])
            n_train = int(self.stats_n(test))
            model = learners.fit_logistic(train, n_train)
            scored = model.transform(learners.scaled_inputs(self.test_rows(test), sc, self.features, KEEP + ["label"]))
            return scored.select("game_id", "season", "home_win", learners.positive_probability(scored).alias("p"))

        return self._predictions("logistic", learners.run_folds(self.plan, fold))

    def stats_n(self, test: str) -> int:
        return self._n_train[test]

    @once
    def _n_train(self) -> dict:
        rows = self.stats.filter(F.col("feature") == self.features[0]).select("test_season", "n_train").collect()
        return {r.test_season: r.n_train for r in rows}

    def tree_inputs(self, rows: DataFrame) -> DataFrame:
        return learners.tree_inputs(rows, self.features, KEEP + ["label"])

    def fit_trees(self, rows: Callable[[str], DataFrame], tests: list[str] | None = None, **params) -> dict:
        """Boosted models of the folds testing ``tests`` (all by default), fitted together on each fold's ``rows``."""
        tests = [test for _, test, _ in self.plan] if tests is None else tests
        return dict(zip(tests, learners.fit_boosted_folds([self.tree_inputs(rows(t)) for t in tests], **params))) if tests else {}

    def boosted_models(self) -> dict:
        """Per test season, the boosted model fitted on every earlier season."""
        return self.memo("boosted_models", lambda: self.fit_trees(self.train_rows))

    def early_boosted_models(self) -> dict:
        """Per test season, the boosted model fitted on the early part of the fold's training games."""
        return self.memo("early_boosted_models", lambda: self.fit_trees(lambda test: self.holdout_rows(test)[0]))

    def boosted_model(self, test_season: str) -> boosting.BoostedTrees:
        """The boosted model of one fold, fitted alone if the others aren't needed yet."""
        if "boosted_models" in self._memo:
            return self.boosted_models()[test_season]
        return self.memo(f"boosted_model/{test_season}", lambda: self.fit_trees(self.train_rows, [test_season])[test_season])

    def tree_forecast(self, model: boosting.BoostedTrees, rows: DataFrame) -> DataFrame:
        scored = model.transform(self.tree_inputs(rows))
        return scored.select("game_id", "season", "home_win", "label", learners.positive_probability(scored).alias("p"))

    def boosted(self) -> DataFrame:
        def build():
            parts = [self.tree_forecast(model, self.test_rows(test)) for test, model in self.boosted_models().items()]
            return self._predictions("boosted", parts)

        return self.memo("boosted", build)

    def calibrated(self, method: str = "isotonic") -> DataFrame:
        if method not in ("isotonic", "sigmoid"):
            raise ValueError(f"unknown calibration method {method!r}; use 'isotonic' or 'sigmoid'")
        return self.memo(f"calibrated/{method}", lambda: self._fit_calibrated(method))

    def _fit_calibrated(self, method: str) -> DataFrame:
        fitted = self.early_boosted_models()

        def fold(task):
            _, test, _ = task
            forecast = lambda rows: self.tree_forecast(fitted[test], rows).withColumnRenamed("p", "p_raw")
            raw = forecast(self.test_rows(test))
            cal = storage.materialize(forecast(self.holdout_rows(test)[1]).select("p_raw", "label"), self.spark, "calibration_rows")
            if method == "isotonic":
                iso = learners.fit_isotonic(cal)
                return iso.transform(raw).select("game_id", "season", "home_win", F.col("p_cal").alias("p"))
            n_cal = cal.count()
            va, lr = learners.fit_sigmoid(cal, n_cal)
            s = lr.transform(va.transform(raw))
            return s.select("game_id", "season", "home_win", learners.positive_probability(s, "cal_prob").alias("p"))

        name = "boosted_isotonic" if method == "isotonic" else "boosted_sigmoid"
        return self._predictions(name, learners.run_folds(self.plan, fold))

    def base_rate(self) -> DataFrame:
        return backtest.base_rate_forecast(self.t.games, self.folds).select(*PRED_COLUMNS)

    def elo(self) -> DataFrame:
        return self.t.elo_forecast(self.min_train).select(*PRED_COLUMNS)


BaseModel = Callable[[DataFrame], Callable[[DataFrame], DataFrame]]


def scaling_of(train: DataFrame, features: list[str] = FEATURES) -> tuple[learners.Scaling, int]:
    """Imputation and scaling of ``features`` on training rows, and the number of rows."""
    seasons = train.select(F.lit("fold").alias("test_season"), "season").distinct()
    stats = storage.materialize(learners.feature_stats(train, seasons, features), train.sparkSession, "feature_stats")
    return learners.collect_scalings(stats)["fold"], stats.first().n_train


def logistic_base(train: DataFrame, features: list[str] = FEATURES, scaled: tuple[learners.Scaling, int] | None = None) -> Callable[[DataFrame], DataFrame]:
    """Fit the logistic model of ``features``, its imputation and scaling included, on labelled rows; returns its forecaster.

    ``scaled`` may hold what ``scaling_of`` found on these rows, for these features or more.
    """
    scaling, n_train = scaled or scaling_of(train, features)
    model = learners.fit_logistic(learners.scaled_inputs(train, scaling, features, ["label"]), n_train)

    def forecast(rows: DataFrame) -> DataFrame:
        scored = model.transform(learners.scaled_inputs(rows, scaling, features, KEEP + ["label"]))
        return scored.select("game_id", "season", "home_win", "label", learners.positive_probability(scored).alias("p_raw"))

    return forecast


def calibrated_predictions(wf: WalkForward, base: BaseModel) -> DataFrame:
    """Walk-forward forecasts of any base model, as they are and after both calibrations.

    ``base`` takes labelled training rows and returns a function from rows to game_id, season, home_win,
    label and p_raw. Per fold it is fitted on the early training games only; the late ones fit the
    calibration maps. If these have one outcome only, it is the calibrated forecast.
    """
    return _calibrated_folds(wf, lambda test, early: base(early))


def calibrated_logistic(wf: WalkForward) -> DataFrame:
    """``calibrated_predictions`` of the logistic model on the run's features. Runs on some of the features share their scaling."""
    return _calibrated_folds(wf, lambda test, early: logistic_base(early, wf.features, wf.early_scaling(test)))


def _calibrated_folds(wf: WalkForward, fit: Callable[[str, DataFrame], Callable[[DataFrame], DataFrame]]) -> DataFrame:
    def fold(task):
        _, test, _ = task
        early, rest = wf.holdout_rows(test)
        forecast = fit(test, early)
        late = storage.materialize(forecast(rest).select("p_raw", "label"), wf.spark, "calibration_rows")
        raw = forecast(wf.test_rows(test)).drop("label")
        n, low, high = late.agg(F.count("*"), F.min("label"), F.max("label")).first()
        if low == high:
            return raw.withColumns({"p_sigmoid": F.lit(low), "p_isotonic": F.lit(low)})
        assembler, sigmoid = learners.fit_sigmoid(late, n)
        out = sigmoid.transform(assembler.transform(learners.fit_isotonic(late).transform(raw)))
        p_sigmoid = learners.positive_probability(out, "cal_prob").alias("p_sigmoid")
        return out.select("game_id", "season", "home_win", "p_raw", p_sigmoid, F.col("p_cal").alias("p_isotonic"))

    parts = learners.run_folds(wf.plan, fold)
    return reduce(DataFrame.unionByName, parts)


def calibrated_logistic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward logistic forecasts with both calibrations next to the raw probability."""
    return calibrated_logistic(WalkForward.shared(spark, data_dir))


def model_season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every model in every held-out season and over all, next to the base rate."""
    preds = walk_forward_table(spark, WalkForward.shared(spark, data_dir))
    return metrics.fold_scores(preds, by=["model"])


def labelled_rows(df: DataFrame) -> DataFrame:
    return learners.labelled(df)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold median, mean and population std of each feature over training rows."""
    return WalkForward.shared(spark, data_dir).stats


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold approximate feature medians (rank error at most 0.001 n)."""
    wf = WalkForward.shared(spark, data_dir)
    return learners.approx_feature_medians(wf.frame, backtest.train_pairs(wf.folds), features=wf.features)


def logistic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward L2 logistic regression on imputed, standardised features."""
    return WalkForward.shared(spark, data_dir).logistic()


def margin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward forecasts of the home team's winning margin, and of a win from the margin's usual error.

    Errors are taken as normal, with the root mean square of the training rows' errors as their deviation.
    """
    wf = WalkForward.shared(spark, data_dir)
    margins = wf.t.games.select("game_id", (F.col("home_pts") - F.col("away_pts")).cast("int").alias("margin"))
    rows = storage.materialize(wf.frame.join(margins, "game_id"), spark, "margins", ["season"])
    keep = ["game_id", "season", "home_win", "margin"]

    scalings = wf.scalings

    def fold(task):
        _, test, _ = task
        inputs = lambda part: learners.scaled_inputs(rows.filter(part), scalings[test], wf.features, keep)
        train = inputs(F.col("season") < test)
        model = learners.fit_ridge(train, "margin")
        error = F.col("margin") - F.col("prediction")
        sigma = float(model.transform(train).agg(F.sqrt(F.avg(error * error))).first()[0])
        scored = model.transform(inputs(F.col("season") == test)).withColumnRenamed("prediction", "predicted")
        sure = (F.signum("predicted") + 1) / 2
        p = scoring.normal_cdf(F.col("predicted") / F.lit(sigma)) if sigma > 0 else sure
        return scored.select(F.lit("margin").alias("model"), *keep, "predicted", F.lit(sigma).alias("sigma"), p.alias("p"))

    return reduce(DataFrame.unionByName, learners.run_folds(wf.plan, fold))


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward boosted trees (400 trees, depth 4) on raw features."""
    return WalkForward.shared(spark, data_dir).boosted()


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees recalibrated per fold by isotonic regression on a late holdout."""
    return WalkForward.shared(spark, data_dir).calibrated("isotonic")


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees recalibrated per fold by a one-input logistic map on a late holdout."""
    return WalkForward.shared(spark, data_dir).calibrated("sigmoid")


def walk_forward_table(spark: SparkSession, wf: WalkForward) -> DataFrame:
    """All models' out-of-fold predictions, written partitioned by model and read back."""
    parts = wf.all_models()
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    path = storage.run_dir(spark, "predictions")
    storage.write_parquet(allp, path, ["model"])
    return storage.read_parquet(spark, path, schemas.PREDICTIONS).select(*PRED_COLUMNS)


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of every model over the same held-out games."""
    return walk_forward_table(spark, WalkForward.shared(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by pooled walk-forward log loss; written to the shared folder."""
    preds = walk_forward_table(spark, WalkForward.shared(spark, data_dir))
    s = metrics.score_forecasts(preds)
    board = metrics.ranked(s, ["log_loss", "model"]).select(
        "model", "n", "log_loss", "brier", "accuracy", F.col("rank").cast("int")
    )
    return storage.materialize(board, spark, "leaderboard")


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin equal-frequency reliability curves of the logistic, boosted and calibrated boosted models."""
    wf = WalkForward.shared(spark, data_dir)
    lg, gb, iso = wf.all_models()[2:]
    preds = lg.unionByName(gb).unionByName(iso)
    return metrics.reliability_quantile(preds, 10, by=["model"]).select("model", "bin", "mean_p", "observed", "n")


def betting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic forecasts against the market: log losses and the edge sweep, written as one table."""
    wf = WalkForward.shared(spark, data_dir)
    preds = storage.materialize(wf.logistic(), spark, "logistic_predictions")
    overlap = market.market_overlap(preds, wf.t.odds)
    sweep = market.edge_sweep(overlap)
    mvm = market.model_vs_market(overlap).withColumnRenamed("n", "n_overlap")
    one = F.lit(1).alias("_k")
    rep = sweep.select("*", one).join(F.broadcast(mvm.select("*", one)), "_k").drop("_k")
    return storage.materialize(rep, spark, "betting_report")


def graded_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic walk-forward forecasts graded and named, written for the report pages."""
    wf = WalkForward.shared(spark, data_dir)
    g = reports.grade_predictions(wf.logistic(), wf.t.games, wf.t.teams)
    return storage.materialize(g, spark, "graded_games", ["season"])


def feature_attribution_rows(spark: SparkSession, wf: WalkForward) -> DataFrame:
    last = wf.t.seasons[-1]
    test = labelled_rows(wf.frame.filter(F.col("season") == last))
    if any(t == last for _, t, _ in wf.plan):
        # The walk-forward fold testing the last season was fitted on exactly the other seasons.
        model = wf.boosted_model(last)
    else:
        train = labelled_rows(wf.frame.filter(F.col("season") < last))
        model = learners.fit_boosted(learners.tree_inputs(train, wf.features, KEEP + ["label"]))
    path = storage.run_dir(spark, "attribution_model")
    model.write().save(path)
    trees, weights = explain.read_trees(spark, path)
    leaves, base = explain.compile_model(trees, weights)
    # The assembler keeps its input columns, so the model's own (NULL-replaced) inputs sit beside its margin.
    scored = model.transform(learners.tree_inputs(test, wf.features, KEEP + ["label"]))
    margin = F.lit(explain.LOG_ODDS_SCALE) * learners.vector_to_array("rawPrediction").getItem(1)
    inputs = scored.select("game_id", margin.alias("margin"), *wf.features)
    bc = spark.sparkContext.broadcast(leaves)
    return explain.explain_games(inputs, wf.features, bc, base)


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree attributions of the boosted model's log-odds for every game of the last season."""
    return feature_attribution_rows(spark, WalkForward.shared(spark, data_dir))


def importance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution, flagging a dominant feature."""
    attr = storage.materialize(feature_attributions(spark, data_dir), spark, "attributions")
    return explain.importance_audit(attr)


def fit_serving_models(spark: SparkSession, frame: DataFrame, out_dir: str, features: list[str] = FEATURES) -> DataFrame:
    """Fit the logistic and boosted serving models on every game of ``frame`` and save them with their scaling."""
    everything = frame.select("season").distinct().select(F.lit("all").alias("test_season"), "season")
    stats = learners.feature_stats(frame, everything, features)
    storage.write_parquet(stats, f"{out_dir}/scaling")
    stats = spark.read.parquet(f"{out_dir}/scaling")
    scaling = learners.collect_scalings(stats)["all"]
    rows = labelled_rows(frame)
    n = int(stats.filter(F.col("feature") == features[0]).first().n_train)

    def fit(kind: str) -> None:
        if kind == "logistic":
            lr = learners.fit_logistic(learners.scaled_inputs(rows, scaling, features, ["label"]), n)
            lr.write().overwrite().save(f"{out_dir}/logistic")
        else:
            gbt = learners.fit_boosted(learners.tree_inputs(rows, features, ["label"]))
            gbt.write().save(f"{out_dir}/boosted")

    learners.run_folds(["logistic", "boosted"], fit, max_workers=2)
    return spark.createDataFrame(
        [("logistic", f"{out_dir}/logistic", n), ("boosted", f"{out_dir}/boosted", n),
         ("scaling", f"{out_dir}/scaling", n)],
        "artifact string, path string, n_train long",
    )


def serving_models(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """The session's serving models over ``data_dir``: fitted and saved once, then reused by every job."""
    wf = WalkForward.shared(spark, data_dir)

    def build():
        out_dir = storage.run_dir(spark, "serving_models")
        return out_dir, fit_serving_models(spark, wf.frame, out_dir, wf.features)

    return wf.memo("serving", build)


def fit_final_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving models fitted on all games, saved under the shared folder; returns what was saved."""
    return serving_models(spark, data_dir)[1]


def _matchup_features(spark: SparkSession, t: Inputs, states: DataFrame | None = None) -> DataFrame:
    from courtcast.operators import roster

    st = states if states is not None else team_states_frame(t)
    cur = roster.current_roster(roster.lineup_strength(roster.player_ratings(t.players)))
    return serving.matchup_features(t.matchups, st, cur)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen features of every requested pairing from the teams' latest states."""
    return _matchup_features(spark, Inputs(spark, data_dir))


def matchup_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo home-win probability of every requested pairing."""
    return serving.matchup_elo(_matchup_features(spark, Inputs(spark, data_dir)))


def matchup_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairings scored by Elo, logistic and boosted serving models and their plain mean; written and returned."""
    t = Inputs(spark, data_dir)
    out_dir, _ = serving_models(spark, data_dir)
    states_path = storage.run_dir(spark, "team_states")
    storage.write_parquet(team_states_frame(t), states_path)
    states = spark.read.parquet(states_path)
    scaling = learners.collect_scalings(spark.read.parquet(f"{out_dir}/scaling"))["all"]
    lr = LogisticRegressionModel.load(f"{out_dir}/logistic")
    gbt = boosting.load(spark, f"{out_dir}/boosted")
    feats = _matchup_features(spark, t, states)
    keep = ["pairing_id", "reason", "home_elo", "away_elo"]
    p_lr = lr.transform(learners.scaled_inputs(feats, scaling, FEATURES, ["pairing_id"]))
    p_lr = p_lr.select("pairing_id", learners.positive_probability(p_lr).alias("p_logistic"))
    p_gb = gbt.transform(learners.tree_inputs(feats, FEATURES, ["pairing_id"]))
    p_gb = p_gb.select("pairing_id", learners.positive_probability(p_gb).alias("p_boosted"))
    elo = serving.matchup_elo(feats).select("pairing_id", "p_elo")
    ok = F.col("reason").isNull()
    scored = (
        feats.select(*keep).join(elo, "pairing_id").join(p_lr, "pairing_id").join(p_gb, "pairing_id")
        .select(
            "pairing_id",
            "reason",
            "home_elo",
            "away_elo",
            F.when(ok, F.col("p_elo")).alias("p_elo"),
            F.when(ok, F.col("p_logistic")).alias("p_logistic"),
            F.when(ok, F.col("p_boosted")).alias("p_boosted"),
        )
        .withColumn("p_home", (F.col("p_elo") + F.col("p_logistic") + F.col("p_boosted")) / F.lit(3.0))
        .withColumn("p_away", F.lit(1.0) - F.col("p_home"))
    )
    path = storage.run_dir(spark, "scored_pairings")
    storage.write_parquet(scored, path)
    return spark.read.schema(scored.schema).parquet(path)

