"""The whole study as one plan of written stages.

raw files -> clean observations (+ quarantine) -> complete panel -> prepared
frame with its time split -> train-only scaler statistics -> scaled frame
with direction labels -> six direction models -> predictions and scores ->
moving-average and model-driven back-tests -> ranked strategies.

Each stage is written once under the shared work folder (see
`seriesflow.plans.stages`) and read back, so later stages, later queries and
reruns reuse it, and lineage stays short.  Everything small that decides
the plan (scaler statistics, model weights, best grid candidates) comes
from a written stage, never from data held in driver memory.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.config import (
    FEATURE_COLUMNS, FEATURES_A, FEATURES_B, FEATURES_C, MODEL_RETURNS, MODELS, PANEL_COLUMNS,
    SPREAD_COLUMN, STRATEGIES, TARGET_PRICE, TARGET_RETURN, StudyParams,
)
from seriesflow.functions.values import in_utc_dates, normalised_code
from seriesflow.operators import backtest as bt
from seriesflow.operators import classifiers as clf
from seriesflow.operators import (
    cleaning, cross_asset, crossover_results, currencies, explore, features, history, linear, panel, quality, ticks,
)
from seriesflow.operators import universe as uni
from seriesflow.operators.common import in_parts, to_long
from seriesflow.operators.pairs import pair_correlation_top
from seriesflow.operators.penalty_search import penalty_search
from seriesflow.plans.stages import StageStore, fingerprint, input_files, shared_work_dir, side_by_side
from seriesflow.sources.tables import SCHEMAS, RawTables

PREDICTION_SCHEMA = "dt date, model string, split string, label double, prediction double"


class Study:
    """One run of the study over the raw tables of `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 params: StudyParams | None = None, work_dir: str | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params or StudyParams()
        self.raw = RawTables.read(spark, data_dir, fmt)
        root = shared_work_dir(spark, work_dir)
        files = input_files(spark, [f"{data_dir}/{name}.{fmt}" for name in SCHEMAS])
        self.store = StageStore(
            spark, f"{root}/seriesflow-stages/{fingerprint(data_dir, files, fmt, self.params.key())}")
        # Streams and applied loads go on across new files and new code, so their folder depends on neither.
        span = f"{self.params.span_start}-{self.params.span_end}"
        self.state_root = f"{root}/seriesflow-state/{sha1(f'{data_dir} {span}'.encode()).hexdigest()[:16]}"
        self._memo: dict = {}

    # ---- cleaning -------------------------------------------------------
    def judged(self) -> DataFrame:
        """Rows of complete loads with catalog attributes and reason."""
        p = self.params
        rows = cleaning.complete_load_rows(self.raw.observations, self.raw.loads)
        return cleaning.judge_rows(rows, self.raw.catalog, p.span_start, p.span_end)

    def accepted(self, frequency: str, wanted: Column | None = None) -> DataFrame:
        """Valid rows of one frequency, all or the `wanted` ones; the scan skips what lies outside the span."""
        in_span = in_utc_dates(F.col("obs_ts"), self.params.span_start, self.params.span_end)
        judged = self.judged() if wanted is None else self.judged().filter(wanted)
        return cleaning.accepted_rows(judged.filter(in_span), frequency)

    def clean(self) -> DataFrame:
        """Clean daily observations, written partitioned by year of dt."""
        def build():
            c = cleaning.latest_per_key(self.accepted("daily"), rows=self.raw.observations.count())
            return c.withColumn("year", F.year("dt"))
        t = self.store.table("clean_observations", build, partition_by=["year"])
        return t.select(*cleaning.CLEAN_COLUMNS)

    def clean_by_series(self) -> DataFrame:
        """Clean observations dealt by series, so that windows and sums per series need no other shuffle."""
        clean = self.clean()
        return in_parts(clean, "series_code", clean.count())

    def quarantine(self) -> DataFrame:
        """Rejected rows with reasons, written as a table."""
        return self.store.table("observation_quarantine",
                                lambda: cleaning.quarantine(self.judged()))

    def accepted_daily(self) -> DataFrame:
        return self.accepted("daily")

    def accepted_ticks(self) -> DataFrame:
        return self.accepted("intraday")

    def tick_bars(self) -> DataFrame:
        return ticks.tick_daily_bars(self.accepted_ticks())

    def tick_hourly_bars(self) -> DataFrame:
        return ticks.tick_hourly_bars(self.accepted_ticks())

    def history(self) -> DataFrame:
        """Every value a series date has had and when it was current, written partitioned by year of dt."""
        t = self.store.table("observation_history", lambda: history.observation_history(
            self.accepted("daily"), self.raw.loads).withColumn("year", F.year("dt")), partition_by=["year"])
        return t.select(*history.HISTORY_COLUMNS)

    def late_arrivals(self) -> DataFrame:
        rows = cleaning.complete_load_rows(self.raw.observations, self.raw.loads)
        return quality.late_arrival_report(rows, self.raw.catalog)

    def revisions(self) -> DataFrame:
        return quality.revision_report(self.accepted_daily())

    def load_changes(self) -> DataFrame:
        return quality.load_change_impact(self.accepted_daily())

    def load_reconciliation(self) -> DataFrame:
        return quality.load_reconciliation(self.raw.loads, self.raw.observations)

    def coverage(self) -> DataFrame:
        return quality.series_coverage(self.clean())

    # ---- panel and prepared frame --------------------------------------
    def scan(self) -> DataFrame:
        """Clean values of the panel series, written; rows of other series are left out before their values are read."""
        codes = [code for code, _ in self.panel_series()]
        own = normalised_code(F.col("series_code")).isin(codes)
        return panel.obs_scan(self.store.table("panel_observations", lambda: cleaning.latest_per_key(
            self.accepted("daily", own))), self.raw.catalog)

    def panel_outer(self) -> DataFrame:
        return panel.panel_outer(self.scan())

    def panel(self) -> DataFrame:
        return panel.panel_complete(self.panel_outer())

    def returns(self) -> DataFrame:
        return features.returns_frame(self.panel())

    def prepared(self) -> DataFrame:
        """Prepared frame (dt, split, 80 columns), written."""
        def build():
            f = features.feature_frame(self.returns())
            return features.with_split(f, features.chrono_split(f))
        return self.store.table("prepared", build)

    def split(self) -> DataFrame:
        return self.prepared().select("dt", "split")

    def feature_long(self) -> DataFrame:
        return to_long(self.prepared(), ["dt"], FEATURE_COLUMNS)

    def stats(self) -> DataFrame:
        """Scaler statistics fitted on train rows only, written."""
        return self.store.table("scaler_stats", lambda: features.scaler_stats(
            self.prepared().filter(F.col("split") == "train")))

    def stats_rows(self) -> list:
        if "stats" not in self._memo:
            self._memo["stats"] = self.stats().collect()
        return self._memo["stats"]

    def scaled(self) -> DataFrame:
        """Scaled frame (dt, split, 80 columns, spread on train rows, label)."""
        def build():
            s = features.scale_frame(self.prepared(), self.stats_rows())
            s = s.join(self.split(), "dt", "inner")
            spread = F.when(F.col("split") == "train",
                            F.col("return_ir_usd") - F.col("return_ir_jpy"))
            return s.select("dt", "split", *FEATURE_COLUMNS, spread.alias(SPREAD_COLUMN),
                            F.signum(TARGET_RETURN).alias("label"))
        return self.store.table("scaled", build)

    def scaled_train(self) -> DataFrame:
        return self.scaled().filter(F.col("split") == "train")

    def scaled_test(self) -> DataFrame:
        return self.scaled().filter(F.col("split") == "test")

    def scaled_train_long(self) -> DataFrame:
        return to_long(self.scaled_train(), ["dt"], FEATURE_COLUMNS + [SPREAD_COLUMN])

    def scaled_test_long(self) -> DataFrame:
        return to_long(self.scaled_test(), ["dt"], FEATURE_COLUMNS)

    def labels(self) -> DataFrame:
        return self.scaled().select("dt", "split", "label")

    # ---- exploration ----------------------------------------------------
    def histogram(self) -> DataFrame:
        return explore.histogram(self.scaled_train(), TARGET_RETURN)

    def normal_curve(self) -> DataFrame:
        anchor = explore.histogram_range(self.scaled_train(), TARGET_RETURN)
        return explore.normal_reference_curve(anchor)

    def moving_averages(self) -> DataFrame:
        p = self.params
        ma = bt.moving_averages(self.prepared(), TARGET_PRICE, p.sma_short, p.sma_long)
        return ma

    # ---- linear models --------------------------------------------------
    def _linear_coefficients(self) -> DataFrame:
        def build():
            train = self.scaled_train()
            sums_a = linear.gram_sums(train, FEATURES_A)
            sums_b = linear.gram_sums(train, FEATURES_B)
            tables = [
                linear.coefficient_table(self.spark, "regression",
                                         linear.ols_from_sums(sums_a, FEATURES_A), FEATURES_A),
                linear.coefficient_table(self.spark, "regression2",
                                         linear.ols_from_sums(sums_b, FEATURES_B), FEATURES_B),
                linear.coefficient_table(
                    self.spark, "lasso",
                    linear.lasso_from_sums(sums_b, FEATURES_B, self.params.lasso_alpha), FEATURES_B),
            ]
            out = tables[0]
            for t in tables[1:]:
                out = out.unionByName(t)
            return out.coalesce(1)
        return self.store.table("linear_coefficients", build)

    def coefficients(self, model: str) -> DataFrame:
        return self._linear_coefficients().filter(F.col("model") == model)

    def coefficient_dict(self, model: str) -> dict:
        key = f"coef_{model}"
        if key not in self._memo:
            self._memo[key] = {r["feature"]: r["weight"] for r in self.coefficients(model).collect()}
        return self._memo[key]

    def gram(self) -> DataFrame:
        return linear.gram_matrix(self.scaled_train(), FEATURES_A)

    def linear_predictions(self, model: str) -> DataFrame:
        feats = {"regression": FEATURES_A, "regression2": FEATURES_B, "lasso": FEATURES_B}[model]
        pred = linear.sign_predictions(self.scaled(), self.coefficient_dict(model), feats)
        return pred.select("dt", F.lit(model).alias("model"), "split", "label", "prediction")

    # ---- classifiers ----------------------------------------------------
    def folds(self) -> DataFrame:
        return self.store.table("cv_folds", lambda: clf.cv_folds(
            self.scaled_train().select("dt", "label")))

    def _classifier_train(self) -> DataFrame:
        """Training rows with features, class index and fold, cached.

        Partitions are sized by row count: every model fit runs one Spark
        job per optimiser step or tree level, so tiny partitions only add
        scheduling cost.
        """
        train = self.scaled_train().join(self.folds().select("dt", "fold"), "dt", "inner")
        frame = clf.model_frame(train, FEATURES_C)
        rows = frame.count()
        return frame.repartition(max(1, -(-rows // clf.ROWS_PER_PARTITION))).cache()

    def _write_all(self, tables: dict) -> None:
        for name, df in tables.items():
            self.store.rewrite(name, df)

    def _ensure(self, names: list[str], build) -> None:
        if not all(self.store.exists(n) for n in names):
            self._write_all(build())

    def tree_stage(self) -> None:
        names = ["tree_grid", "tree_importance", "tree_predictions"]

        def build():
            p = self.params
            train = self._classifier_train()
            cands = clf.tree_candidates(p.tree_max_depths, p.tree_min_samples_splits)
            est = clf.tree_estimator(p.tree_max_bins)
            cv = clf.cross_validate(est, clf.tree_param_maps(est, cands), train, p.cv_parallelism)
            best = clf.best_index(cv.avgMetrics)
            grid = self.spark.createDataFrame(
                [(i, d, k, float(m), i == best) for i, ((d, k), m) in enumerate(zip(cands, cv.avgMetrics))],
                "candidate int, max_depth int, min_samples_split int, mean_accuracy double, is_best boolean")
            imp = self.spark.createDataFrame(
                [("tree", f, v) for f, v in clf.importances(cv.bestModel, FEATURES_C)],
                "model string, feature string, importance double")
            self._save(cv.bestModel, "tree")
            preds = self._predict(cv.bestModel, "tree")
            train.unpersist()
            return {"tree_grid": grid, "tree_importance": imp, "tree_predictions": preds}
        self._ensure(names, build)

    def _save(self, model, name: str) -> None:
        """Save a fitted model; the stage tables written after it mark it as complete."""
        model.write().overwrite().save(self.store.path(f"{name}_model"))

    def next_move(self) -> DataFrame:
        """Each model's forecast for the first date after the data, from saved weights and models."""
        self.model_predictions()  # fits and saves what isn't saved yet
        rows = features.next_date_features(self.returns(), MODEL_RETURNS)
        scaled = self.store.table("next_date", lambda: rows.select(
            "as_of", *features.scale_expressions(self.stats_rows(), FEATURES_B)))
        scores = [F.struct(F.lit(model).alias("model"), linear.linear_score(self.coefficient_dict(model), own).alias("score"))
                  for model, own in (("regression", FEATURES_A), ("regression2", FEATURES_B), ("lasso", FEATURES_B))]
        out = scaled.select("as_of", F.inline(F.array(*scores))).withColumn("prediction", F.signum("score"))
        frame = clf.model_frame(scaled.withColumn("label", F.lit(None).cast("double")), FEATURES_C)
        for name, kind in clf.SAVED_MODELS.items():
            saved = kind.load(self.store.path(f"{name}_model"))
            out = out.unionByName(saved.transform(frame).select(
                "as_of", F.lit(name).alias("model"), F.lit(None).cast("double").alias("score"),
                clf.predicted_label().alias("prediction")))
        return out.select("model", "as_of", "score", "prediction")

    def lasso_penalties(self) -> DataFrame:
        """Cross-validated accuracy and kept features of each Lasso penalty."""
        train = self.scaled_train().join(self.folds().select("dt", "fold"), "dt")
        return penalty_search(train, FEATURES_B, list(self.params.lasso_penalties))

    def _predict(self, model, name: str) -> DataFrame:
        frame = clf.model_frame(self.scaled(), FEATURES_C)
        out = clf.class_predictions(model, frame)
        return out.select("dt", F.lit(name).alias("model"), "split", "label", "prediction")

    def tree_grid(self) -> DataFrame:
        self.tree_stage()
        return self.stage("tree_grid")

    def tree_best(self) -> tuple[int, int, int, float]:
        r = self.tree_grid().filter("is_best").first()
        return r["candidate"], r["max_depth"], r["min_samples_split"], r["mean_accuracy"]

    def forest_stage(self) -> None:
        names = ["forest_cv", "forest_importance", "forest_predictions"]

        def build():
            p = self.params
            _, depth, mss, _ = self.tree_best()
            train = self._classifier_train()
            est = clf.forest_estimator(depth, mss, p.forest_trees, p.tree_max_bins)
            cv = clf.cross_validate(est, [{}], train, p.cv_parallelism)
            cvdf = self.spark.createDataFrame(
                [(depth, mss, p.forest_trees, float(cv.avgMetrics[0]))],
                "max_depth int, min_samples_split int, trees int, mean_accuracy double")
            imp = self.spark.createDataFrame(
                [("rf", f, v) for f, v in clf.importances(cv.bestModel, FEATURES_C)],
                "model string, feature string, importance double")
            self._save(cv.bestModel, "rf")
            preds = self._predict(cv.bestModel, "rf")
            train.unpersist()
            return {"forest_cv": cvdf, "forest_importance": imp, "forest_predictions": preds}
        self._ensure(names, build)

    def mlp_stage(self) -> None:
        names = ["mlp_grid", "mlp_predictions"]

        def build():
            p = self.params
            train = self._classifier_train()
            cands = clf.mlp_candidates(p.mlp_activations, p.mlp_hidden_layers)
            est = clf.mlp_estimator(p.mlp_max_iter, p.mlp_tol)
            n_classes = int(train.agg(F.max(clf.LABEL_INDEX)).first()[0]) + 1
            maps = clf.mlp_param_maps(est, cands, len(FEATURES_C), n_classes)
            cv = clf.cross_validate(est, maps, train, p.cv_parallelism)
            best = clf.best_index(cv.avgMetrics)
            grid = self.spark.createDataFrame(
                [(i, a, list(h), float(m), i == best)
                 for i, ((a, h), m) in enumerate(zip(cands, cv.avgMetrics))],
                "candidate int, activation string, hidden_layers array<int>, "
                "mean_accuracy double, is_best boolean")
            self._save(cv.bestModel, "nn")
            preds = self._predict(cv.bestModel, "nn")
            train.unpersist()
            return {"mlp_grid": grid, "mlp_predictions": preds}
        self._ensure(names, build)

    def stage(self, name: str) -> DataFrame:
        """Read a written stage."""
        return self.spark.read.parquet(self.store.path(name))

    def model_predictions(self) -> DataFrame:
        """Predictions of all six models on every train and test date, written."""
        def build():
            self.folds()  # which all classifiers read
            side_by_side(self.spark, [self.mlp_stage, self.forest_stage])  # the forest needs the trees, and fits them first
            parts = [self.linear_predictions(m) for m in ("regression", "regression2", "lasso")]
            parts += [self.stage(n) for n in ("tree_predictions", "forest_predictions", "mlp_predictions")]
            out = parts[0]
            for q in parts[1:]:
                out = out.unionByName(q)
            return out
        return self.store.table("model_predictions", build)

    def predictions_of(self, model: str) -> DataFrame:
        """Predictions of one model (without fitting the others)."""
        if model in ("regression", "regression2", "lasso"):
            return self.linear_predictions(model)
        stage = {"tree": self.tree_stage, "rf": self.forest_stage, "nn": self.mlp_stage}[model]
        stage()
        name = {"tree": "tree_predictions", "rf": "forest_predictions", "nn": "mlp_predictions"}[model]
        return self.stage(name)

    def score(self, model: str) -> DataFrame:
        return linear.accuracy_by_split(self.predictions_of(model), model)

    def scores(self) -> DataFrame:
        """Train and test accuracy of every model, written."""
        def build():
            hit = (F.col("prediction") == F.col("label")).cast("double")
            return self.model_predictions().groupBy("model").agg(
                F.avg(F.when(F.col("split") == "train", hit)).alias("training"),
                F.avg(F.when(F.col("split") == "test", hit)).alias("test"))
        return self.store.table("score_table", build)

    # ---- back-tests -----------------------------------------------------
    def sma_backtest(self, timing: str = bt.SHIFT_POSITION) -> DataFrame:
        p = self.params
        frame = self.prepared()
        if timing == bt.SHIFT_POSITION:
            return self.store.table("sma_backtest", lambda: bt.sma_backtest(
                frame, TARGET_PRICE, p.sma_short, p.sma_long, timing))
        return bt.sma_backtest(frame, TARGET_PRICE, p.sma_short, p.sma_long, timing)

    def sma_sweep(self) -> DataFrame:
        settings = bt.read_settings(self.raw.sma_configs)
        curves = bt.sma_backtests(self.prepared().select("dt", TARGET_PRICE), settings, TARGET_PRICE)
        out = bt.backtest_summary(curves, settings)
        return out.select("config_id", "short_window", "long_window", "timing", "rows",
                          "final_base", "final_sma_pl", "long_share")

    def price_changes(self) -> DataFrame:
        return bt.price_changes(self.prepared(), TARGET_PRICE)

    def model_pnl(self) -> DataFrame:
        """Daily test-period P&L of every strategy, written."""
        return self.store.table("model_pnl", lambda: bt.model_pnl(
            self.price_changes(), self.model_predictions()))

    def leaderboard(self) -> DataFrame:
        return bt.leaderboard(self.model_pnl(), self.scores())

    def cashflows(self) -> DataFrame:
        return bt.cashflows(self.price_changes(), self.model_predictions())

    def report(self) -> DataFrame:
        """Every strategy plus the crossover: accuracy, final P&L and rank."""
        self.clean()
        self.quarantine()
        self.scaled()
        board = self.leaderboard().select("strategy", "final_pl")
        sc = self.scores().select(F.col("model").alias("strategy"), "training", "test")
        sma = self.sma_backtest().agg(F.sum("sma_pl").alias("final_pl")).select(
            F.lit("sma").alias("strategy"), "final_pl")
        rows = board.join(sc, "strategy", "left").unionByName(
            sma.select("strategy", F.lit(None).cast("double").alias("training"),
                       F.lit(None).cast("double").alias("test"), "final_pl"))
        ranked = rows.withColumn("rank", F.rank().over(Window.orderBy(F.desc("final_pl"))).cast("int"))
        return ranked.select("strategy", "training", "test", "final_pl", "rank")

    # ---- every series ---------------------------------------------------
    def universe_returns(self) -> DataFrame:
        """One-step returns of every clean daily series, written."""
        return self.store.table("universe_returns", self.universe_return_rows)

    def universe_return_rows(self) -> DataFrame:
        """The rows of `universe_returns` as a plan, dealt by series."""
        return uni.universe_returns(self.clean_by_series(), self.raw.catalog)

    def universe_lags(self) -> DataFrame:
        """Lag features of every series, as a plan: for one pass over them, writing them costs more."""
        return uni.lag_features(self.universe_return_rows())

    def universe_features(self) -> DataFrame:
        """Lag features of every series with their split, written for jobs that read them several times."""
        return self.store.table("universe_features", lambda: uni.with_split(self.universe_lags()))

    def universe_split(self) -> DataFrame:
        """Lag features with their split: the written ones if there are any, else a plan."""
        return self.universe_features() if self.store.exists("universe_features") else uni.with_split(self.universe_lags())

    def universe_stats(self) -> DataFrame:
        return self.store.table("universe_scaler_stats", lambda: uni.scaler_stats_wide(self.universe_split()))

    def universe_scaled(self) -> DataFrame:
        return uni.scaled_rows(self.universe_features(), self.universe_stats())

    def universe_fits(self) -> DataFrame:
        return self.store.table("universe_direction_fits", lambda: uni.direction_fits(
            self.universe_scaled()))

    def universe_predictions(self) -> DataFrame:
        return uni.direction_predictions(self.universe_scaled(), self.universe_fits())

    def universe_direction(self) -> DataFrame:
        return uni.direction_scores(self.universe_fits(), self.universe_predictions())

    def universe_ols_pnl(self) -> DataFrame:
        pnl = uni.ols_pnl(self.universe_predictions())
        fitted = self.universe_fits().filter(F.col("w1").isNotNull()).select("series_code")
        out = fitted.join(pnl, "series_code", "left")
        return out.select("series_code",
                          F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
                          "final_base", "final_pl", "test")

    def panel_series(self) -> list[tuple[str, str]]:
        """(series_code, column_name) of the panel series; each is a column of the panel."""
        rows = (self.raw.catalog.filter(F.col("column_name").isNotNull())
                .select("series_code", "column_name").collect())
        return sorted((r[0], r[1]) for r in rows)

    def price_series(self) -> DataFrame:
        """Clean rows of daily price series as (series_code, dt, price)."""
        prices = self.raw.catalog.filter(F.col("kind") == "price").select("series_code")
        return (self.clean_by_series().join(prices, "series_code", "left_semi")
                .select("series_code", "dt", F.col("value").alias("price")))

    def universe_sma_rows(self) -> DataFrame:
        """Daily crossover rows of every price series and setting, as a plan: they are many times the clean rows."""
        return bt.sma_backtests(
            self.price_series(), bt.read_settings(self.raw.sma_configs), "price", ["series_code"])

    def universe_sma_curves(self) -> DataFrame:
        """Daily crossover rows of every price series and setting, written by setting."""
        return self.store.table("universe_sma_curves", lambda: self.universe_sma_rows().select(
            "series_code", "config_id", "dt", "price", "sma_short", "sma_long", "held_position", "base", "sma_pl",
            "cum_sma_pl"), partition_by=["config_id"])

    def universe_sma_summary(self) -> DataFrame:
        """Final crossover results per price series and setting, written.

        Computed from the back-test plan directly (the per-date curves are
        written only by universe_sma_curves).
        """
        return self.store.table("universe_sma_summary", lambda: bt.backtest_summary(
            self.universe_sma_rows(), bt.read_settings(self.raw.sma_configs),
            ["series_code"], universe=self.price_series()).select(
                "series_code", "config_id", "rows", "final_base", "final_sma_pl", "long_share"))

    def universe_sma_trades(self) -> DataFrame:
        """Every trade of the crossover back-tests, written."""
        return self.store.table("universe_sma_trades", lambda: crossover_results.trades(self.universe_sma_rows()))

    def universe_pair_correlations(self) -> DataFrame:
        """The best correlated partners of every series; their returns are written as dense blocks."""
        return pair_correlation_top(self.universe_returns(), keep=lambda blocks: self.store.table(
            "return_blocks", lambda: blocks))

    def universe_prices_usd(self) -> DataFrame:
        return currencies.prices_usd(self.clean(), self.raw.catalog, self.params.span_end)

    def universe_cross_asset(self) -> DataFrame:
        """Direction forecasts of every series from the panel's latest returns, scored and traded."""
        # Rows are several times as wide as the clean ones, so they are made twice and not written.
        rows = cross_asset.forecast_rows(
            self.universe_return_rows(), self.returns(), MODEL_RETURNS, self.params.span_end)
        k = len(MODEL_RETURNS)
        fits = self.store.table("cross_asset_fits", lambda: cross_asset.direction_fits(rows, k))
        return cross_asset.forecast_results(rows, fits, k)

    def universe_sma_by_year(self) -> DataFrame:
        """Crossover results per price series, setting and calendar year."""
        return bt.yearly_summary(self.universe_sma_rows(), ["series_code"])

__all__ = ["Study", "PANEL_COLUMNS", "MODELS", "STRATEGIES"]
