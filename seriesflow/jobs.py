"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the raw tables (observations, loads, series_catalog,
sma_configs) as `<name>.parquet`.  Jobs of the study share written stages
(see `seriesflow.plans.study`), so running several of them over the same
folder computes each stage once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.config import FEATURE_COLUMNS, PAIRS, SPREAD_COLUMN, TARGET_RETURN, StudyParams
from seriesflow.operators import backtest as bt
from seriesflow.operators import crossover_results, explore, panel
from seriesflow.operators import universe as uni
from seriesflow.plans.incremental import IncrementalUpsert
from seriesflow.plans.study import Study
from seriesflow.plans.walk_forward import walk_forward
from seriesflow.streaming.observations import ObservationUpsertStream, single_file_source
from seriesflow.streaming.signals import SignalStream
from seriesflow.streaming.ticks import TickBarStream


# ---- cleaning and data quality ------------------------------------------
def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated value per daily series and business date."""
    return Study(spark, data_dir).clean()


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows of complete loads, as received, with the first reason."""
    return Study(spark, data_dir).quarantine()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared versus received row counts of every load."""
    return Study(spark, data_dir).load_reconciliation()


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, rows arriving 30+ days late, largest delay."""
    return Study(spark, data_dir).late_arrivals()


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series dates revised between deliveries: first and final values."""
    return Study(spark, data_dir).revisions()


def load_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete load: clean series dates created, revised or left unchanged."""
    return Study(spark, data_dir).load_changes()


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date coverage of every clean daily series."""
    return Study(spark, data_dir).coverage()


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value a series date has had, and from when to when it was the current one."""
    return Study(spark, data_dir).history()


def tick_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open/high/low/close/count bars of the intraday tick series."""
    return Study(spark, data_dir).tick_bars()


def tick_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open/high/low/close/count bars of the intraday tick series."""
    return Study(spark, data_dir).tick_hourly_bars()


# ---- panel and prepared frame -------------------------------------------
def obs_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean values of the ten panel series, named by panel column."""
    return Study(spark, data_dir).scan()


def panel_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel series aligned on the union of their dates."""
    return Study(spark, data_dir).panel_outer()


def panel_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which all ten panel series have a value."""
    return Study(spark, data_dir).panel()


def panel_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many dates each panel series costs the complete panel."""
    return panel.panel_losses(Study(spark, data_dir).panel_outer())


def usdjpy_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar-yen level on every complete panel date."""
    return panel.usdjpy_level(Study(spark, data_dir).panel())


def cross_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euro-yen cross rate on every complete panel date."""
    return panel.cross_rate(Study(spark, data_dir).panel())


def returns_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete panel with log returns of prices and differences of rates."""
    return Study(spark, data_dir).returns()


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared frame in long form (dt, column, value), 80 columns per date."""
    return Study(spark, data_dir).feature_long()


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test label of every prepared date (last fifth is test)."""
    return Study(spark, data_dir).split()


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of every prepared column, train rows."""
    return Study(spark, data_dir).stats()


def scaled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised train rows in long form, with the rate spread."""
    return Study(spark, data_dir).scaled_train_long()


def scaled_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows standardised with train statistics, long form."""
    return Study(spark, data_dir).scaled_test_long()


def preview_scaled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled train rows of the five earliest dates."""
    s = Study(spark, data_dir)
    first = s.scaled_train().select("dt").orderBy("dt").limit(5)
    return s.scaled_train_long().join(F.broadcast(first), "dt", "left_semi")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign of the scaled dollar-yen return of every scaled row."""
    return Study(spark, data_dir).labels()


# ---- exploration --------------------------------------------------------
def rate_spread_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled rate-spread change against scaled dollar-yen return."""
    return Study(spark, data_dir).scaled_train().select("dt", SPREAD_COLUMN, TARGET_RETURN)


def pair_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points of the studied column pairs, long form."""
    return explore.pair_scatter(Study(spark, data_dir).scaled_train())


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each studied pair over scaled train rows."""
    return explore.pair_correlation(Study(spark, data_dir).scaled_train())


def usdjpy_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """25- and 250-row moving averages of dollar-yen over the prepared frame."""
    return Study(spark, data_dir).moving_averages().select(
        "dt", "fx_usdjpy", "sma_short", "sma_long")


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of scaled train dollar-yen returns."""
    return Study(spark, data_dir).histogram()


def normal_reference_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled standard normal density drawn over the return histogram."""
    return Study(spark, data_dir).normal_curve()


def return_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of non-missing scaled train dollar-yen returns."""
    return explore.return_count(Study(spark, data_dir).scaled_train())


# ---- models -------------------------------------------------------------
def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-product sums of intercept, dollar-yen lags and label (train)."""
    return Study(spark, data_dir).gram()


def ols_a_coef(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights of the three-feature direction model."""
    return Study(spark, data_dir).coefficients("regression")


def ols_a_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-feature least-squares direction of every scaled row."""
    return Study(spark, data_dir).linear_predictions("regression").select(
        "dt", "split", "label", "prediction")


def ols_a_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of the three-feature model."""
    return Study(spark, data_dir).score("regression")


def ols_b_coef(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights of the 27-feature direction model."""
    return Study(spark, data_dir).coefficients("regression2")


def ols_b_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of the 27-feature model."""
    return Study(spark, data_dir).score("regression2")


def lasso_coef(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso weights of the 27-feature direction model."""
    return Study(spark, data_dir).coefficients("lasso")


def lasso_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of the Lasso model."""
    return Study(spark, data_dir).score("lasso")


def lasso_penalty_search(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Cross-validated accuracy of each Lasso penalty (`lasso_penalties` of `params`), and the features it keeps."""
    return Study(spark, data_dir, params).lasso_penalties()


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified ordered five-fold assignment of the train rows."""
    return Study(spark, data_dir).folds()


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of the 15 decision-tree settings."""
    return Study(spark, data_dir).tree_grid()


def tree_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning decision-tree setting."""
    return Study(spark, data_dir).tree_grid().filter("is_best").select(
        "candidate", "max_depth", "min_samples_split", "mean_accuracy")


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the refitted best tree."""
    s = Study(spark, data_dir)
    s.tree_stage()
    return s.stage("tree_importance")


def tree_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of the refitted best tree."""
    return Study(spark, data_dir).score("tree")


def forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of the forest with the best tree setting."""
    s = Study(spark, data_dir)
    s.forest_stage()
    return s.stage("forest_cv")


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the refitted forest."""
    s = Study(spark, data_dir)
    s.forest_stage()
    return s.stage("forest_importance")


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of the refitted forest."""
    return Study(spark, data_dir).score("rf")


def mlp_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of the six perceptron settings."""
    s = Study(spark, data_dir)
    s.mlp_stage()
    return s.stage("mlp_grid")


def mlp_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of the refitted best perceptron."""
    return Study(spark, data_dir).score("nn")


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction predictions of all six models on every date."""
    return Study(spark, data_dir).model_predictions()


def next_move_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction of the dollar-yen return on the first date after the data, by each saved model."""
    return Study(spark, data_dir).next_move()


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of all six models."""
    return Study(spark, data_dir).scores()


# ---- back-tests ---------------------------------------------------------
def sma_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """25/250 crossover on dollar-yen, position from the previous signal."""
    return Study(spark, data_dir).sma_backtest(bt.SHIFT_POSITION)


def sma_backtest_shift_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """25/250 crossover comparing the previous day's averages."""
    return Study(spark, data_dir).sma_backtest(bt.SHIFT_SIGNAL)


def sma_config_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final results of the dollar-yen crossover under every stored setting."""
    return Study(spark, data_dir).sma_sweep()


def model_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily test-period P&L of always-long and the six models."""
    return Study(spark, data_dir).model_pnl()


def model_pnl_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running P&L curve of every strategy."""
    return bt.cumulative_pnl(Study(spark, data_dir).model_pnl())


def strategy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategies ranked by final test-period P&L."""
    return Study(spark, data_dir).leaderboard()


def cashflow_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated cash flows of every strategy's positions."""
    return Study(spark, data_dir).cashflows()


def study_report(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The whole study, from raw files to ranked strategies; `params` sets the date span, windows and grids."""
    return Study(spark, data_dir, params).report()


def study_walk_forward(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Every strategy in every test year, with all models refitted on the years before; `params` sets the first year."""
    return walk_forward(Study(spark, data_dir, params))


def observation_upsert_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed clean table after applying every load in order, resumable."""
    s = Study(spark, data_dir)
    job = IncrementalUpsert(spark, s.raw, f"{s.state_root}/incremental",
                            s.params.span_start, s.params.span_end)
    return job.run()


def load_withdrawal(spark: SparkSession, data_dir: str, load_ids: list[int] | None = None) -> DataFrame:
    """Withdraw loads from a keyed clean table of their own, and report every series date this affects.

    By default it is the complete load that started last.
    """
    s = Study(spark, data_dir)
    job = IncrementalUpsert(spark, s.raw, f"{s.state_root}/withdrawal", s.params.span_start, s.params.span_end)
    if load_ids is None:
        latest = s.raw.loads.where("status = 'complete'").orderBy(F.desc("started_at"), F.desc("load_id"))
        load_ids = [row.load_id for row in latest.select("load_id").limit(1).collect()]
    job.run()
    return job.withdraw(load_ids)


def observation_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed clean table maintained from the observation stream."""
    s = Study(spark, data_dir)
    job = ObservationUpsertStream(spark, data_dir, f"{s.state_root}/stream_upsert", returns=False,
                                  span_start=s.params.span_start, span_end=s.params.span_end)
    job.run(*single_file_source(data_dir))
    return job.table()


def universe_returns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series returns maintained from the observation stream."""
    s = Study(spark, data_dir)
    job = ObservationUpsertStream(spark, data_dir, f"{s.state_root}/stream_returns", returns=True,
                                  span_start=s.params.span_start, span_end=s.params.span_end)
    job.run(*single_file_source(data_dir))
    return job.returns_table()


def sma_signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price series and setting, the position to hold into the next date, maintained from the observation stream."""
    s = Study(spark, data_dir)
    job = SignalStream(spark, data_dir, f"{s.state_root}/stream_signals", returns=True,
                       span_start=s.params.span_start, span_end=s.params.span_end)
    job.run(*single_file_source(data_dir))
    return job.derived_table()


def tick_daily_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tick bars from the stream, counting ticks that arrive in time."""
    s = Study(spark, data_dir)
    job = TickBarStream(spark, data_dir, f"{s.state_root}/stream_ticks")
    job.run(*single_file_source(data_dir))
    return job.final_bars(s.raw.observations)


# ---- every series -------------------------------------------------------
def universe_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step returns of every clean daily series."""
    return Study(spark, data_dir).universe_returns().select(
        "series_code", "dt", "prev_dt", "value", "ret")


def universe_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and date range of each series' returns."""
    return uni.return_summary(Study(spark, data_dir).universe_returns())


def universe_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-one-to-three return features of every series."""
    return Study(spark, data_dir).universe_lags().select(
        "series_code", "dt", "value", "ret", "ret_lag1", "ret_lag2", "ret_lag3")


def universe_chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, train rows, test rows, first test date."""
    return uni.split_summary(Study(spark, data_dir).universe_split())


def universe_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series train statistics of the return and its lags."""
    return uni.scaler_stats_long(Study(spark, data_dir).universe_stats())


def universe_direction_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series least-squares direction model on its own lags, scored."""
    return Study(spark, data_dir).universe_direction()


def universe_ols_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series P&L of trading its own direction forecast over test dates."""
    return Study(spark, data_dir).universe_ols_pnl()


def universe_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of every series' returns."""
    return uni.return_histograms(Study(spark, data_dir).universe_returns())


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tail and median quantiles of every series' returns."""
    return uni.return_quantiles(Study(spark, data_dir).universe_returns())


def daily_active_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of series with a clean value on each date."""
    return uni.daily_active_series(Study(spark, data_dir).clean())


def universe_core_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every series' returns with each panel series."""
    s = Study(spark, data_dir)
    return uni.panel_correlations(s.universe_returns(), s.panel_series())


def universe_pair_corr_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every series, the five other series whose returns correlate most."""
    return Study(spark, data_dir).universe_pair_correlations()


def universe_sma_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crossover back-test rows of every price series and setting."""
    return Study(spark, data_dir).universe_sma_curves().select(
        "series_code", "config_id", "dt", "price", "sma_short", "sma_long",
        "held_position", "base", "sma_pl", "cum_sma_pl")


def universe_sma_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final crossover results of every price series under every setting."""
    return Study(spark, data_dir).universe_sma_summary()


def universe_sma_curves_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossover P&L of every price series and setting per calendar year."""
    return Study(spark, data_dir).universe_sma_by_year()


def universe_sma_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per setting, the ten series with the best final crossover P&L."""
    return uni.sma_top(Study(spark, data_dir).universe_sma_summary())


def universe_prices_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily price in US dollars, by the latest exchange rate on its date."""
    return Study(spark, data_dir).universe_prices_usd()


def universe_cross_asset_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: how well the panel's latest returns forecast its next move, and what trading that gives."""
    return Study(spark, data_dir).universe_cross_asset()


def universe_sma_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of the crossover back-tests, with its opening, closing and result."""
    return Study(spark, data_dir).universe_sma_trades()


def universe_sma_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per setting: daily return, running result and drawdown of an equal-weight portfolio of all price series."""
    return crossover_results.portfolio(Study(spark, data_dir).universe_sma_rows())


def universe_sma_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and year: the setting that earlier years favour, its result, and the best one in hindsight."""
    return crossover_results.walk_forward(Study(spark, data_dir).universe_sma_rows())


__all__ = [name for name in dir() if not name.startswith("_")
           and name not in {"DataFrame", "SparkSession", "F", "Study", "bt", "explore",
                            "panel", "uni", "FEATURE_COLUMNS", "PAIRS", "SPREAD_COLUMN",
                            "TARGET_RETURN", "annotations", "IncrementalUpsert",
                            "crossover_results", "ObservationUpsertStream", "single_file_source", "walk_forward", "SignalStream", "TickBarStream"}]
