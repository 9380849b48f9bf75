"""Every query with reference SQL equals DuckDB over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriesflow import jobs
from seriesflow.operators import (
    backtest, classifiers, cleaning, crossover_results, currencies, explore, features, history, linear, panel, quality,
    signals, ticks, universe,
)
from seriesflow.plans import incremental
from seriesflow.streaming import ticks as stream_ticks
from tests.oracle import assert_same, duck

CASES = {
    "clean_observations": (jobs.clean_observations, cleaning.CLEAN_OBSERVATIONS_SQL),
    "observation_quarantine": (jobs.observation_quarantine, cleaning.OBSERVATION_QUARANTINE_SQL),
    "load_reconciliation": (jobs.load_reconciliation, quality.LOAD_RECONCILIATION_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "revision_report": (jobs.revision_report, quality.REVISION_REPORT_SQL),
    "load_change_impact": (jobs.load_change_impact, quality.LOAD_CHANGE_IMPACT_SQL),
    "series_coverage": (jobs.series_coverage, quality.SERIES_COVERAGE_SQL),
    "tick_daily_bars": (jobs.tick_daily_bars, ticks.TICK_DAILY_BARS_SQL),
    "tick_hourly_bars": (jobs.tick_hourly_bars, ticks.TICK_HOURLY_BARS_SQL),
    "obs_scan": (jobs.obs_scan, panel.OBS_SCAN_SQL),
    "panel_outer": (jobs.panel_outer, panel.PANEL_OUTER_SQL),
    "panel_complete": (jobs.panel_complete, panel.PANEL_COMPLETE_SQL),
    "usdjpy_level": (jobs.usdjpy_level, panel.USDJPY_LEVEL_SQL),
    "cross_rate": (jobs.cross_rate, panel.CROSS_RATE_SQL),
    "returns_frame": (jobs.returns_frame, features.RETURNS_FRAME_SQL),
    "feature_frame": (jobs.feature_frame, features.FEATURE_FRAME_SQL),
    "chrono_split": (jobs.chrono_split, features.CHRONO_SPLIT_SQL),
    "scaler_stats": (jobs.scaler_stats, features.SCALER_STATS_SQL),
    "scaled_train": (jobs.scaled_train, features.SCALED_TRAIN_SQL),
    "scaled_test": (jobs.scaled_test, features.SCALED_TEST_SQL),
    "direction_label": (jobs.direction_label, features.DIRECTION_LABEL_SQL),
    "preview_scaled_train": (jobs.preview_scaled_train, explore.PREVIEW_SCALED_TRAIN_SQL),
    "rate_spread_scatter": (jobs.rate_spread_scatter, explore.RATE_SPREAD_SCATTER_SQL),
    "pair_scatter": (jobs.pair_scatter, explore.PAIR_SCATTER_SQL),
    "pair_correlation": (jobs.pair_correlation, explore.PAIR_CORRELATION_SQL),
    "return_histogram": (jobs.return_histogram, explore.RETURN_HISTOGRAM_SQL),
    "normal_reference_curve": (jobs.normal_reference_curve, explore.NORMAL_REFERENCE_CURVE_SQL),
    "return_count": (jobs.return_count, explore.RETURN_COUNT_SQL),
    "usdjpy_moving_averages": (jobs.usdjpy_moving_averages, backtest.USDJPY_MOVING_AVERAGES_SQL),
    "gram_matrix": (jobs.gram_matrix, linear.GRAM_MATRIX_SQL),
    "ols_a_coef": (jobs.ols_a_coef, linear.OLS_A_COEF_SQL),
    "ols_a_predictions": (jobs.ols_a_predictions, linear.OLS_A_PREDICTIONS_SQL),
    "ols_a_score": (jobs.ols_a_score, linear.OLS_A_SCORE_SQL),
    "cv_folds": (jobs.cv_folds, classifiers.CV_FOLDS_SQL),
    "sma_backtest": (jobs.sma_backtest, backtest.SMA_BACKTEST_SQL),
    "sma_backtest_shift_signal": (jobs.sma_backtest_shift_signal,
                                  backtest.SMA_BACKTEST_SHIFT_SIGNAL_SQL),
    "sma_config_sweep": (jobs.sma_config_sweep, backtest.SMA_CONFIG_SWEEP_SQL),
    "observation_upsert_incremental": (jobs.observation_upsert_incremental,
                                       cleaning.CLEAN_OBSERVATIONS_SQL),
    "observation_stream_upsert": (jobs.observation_stream_upsert, cleaning.CLEAN_OBSERVATIONS_SQL),
    "tick_daily_bars_stream": (jobs.tick_daily_bars_stream, stream_ticks.TICK_DAILY_BARS_STREAM_SQL),
    "universe_returns_stream": (jobs.universe_returns_stream, universe.UNIVERSE_RETURNS_SQL),
    "universe_returns": (jobs.universe_returns, universe.UNIVERSE_RETURNS_SQL),
    "universe_return_summary": (jobs.universe_return_summary, universe.UNIVERSE_RETURN_SUMMARY_SQL),
    "universe_lag_features": (jobs.universe_lag_features, universe.UNIVERSE_LAG_FEATURES_SQL),
    "universe_chrono_split": (jobs.universe_chrono_split, universe.UNIVERSE_CHRONO_SPLIT_SQL),
    "universe_scaler_stats": (jobs.universe_scaler_stats, universe.UNIVERSE_SCALER_STATS_SQL),
    "universe_direction_ols": (jobs.universe_direction_ols, universe.UNIVERSE_DIRECTION_OLS_SQL),
    "universe_ols_pnl": (jobs.universe_ols_pnl, universe.UNIVERSE_OLS_PNL_SQL),
    "universe_histogram": (jobs.universe_histogram, universe.UNIVERSE_HISTOGRAM_SQL),
    "daily_active_series_approx": (jobs.daily_active_series_approx,
                                   universe.DAILY_ACTIVE_SERIES_SQL),
    "universe_core_correlation": (jobs.universe_core_correlation,
                                  universe.UNIVERSE_CORE_CORRELATION_SQL),
    "universe_pair_corr_top": (jobs.universe_pair_corr_top, universe.UNIVERSE_PAIR_CORR_TOP_SQL),
    "universe_sma_curves": (jobs.universe_sma_curves, universe.UNIVERSE_SMA_CURVES_SQL),
    "universe_sma_summary": (jobs.universe_sma_summary, universe.UNIVERSE_SMA_SUMMARY_SQL),
    "universe_sma_curves_summary_by_year": (jobs.universe_sma_curves_summary_by_year,
                                            universe.UNIVERSE_SMA_BY_YEAR_SQL),
    "universe_sma_top": (jobs.universe_sma_top, universe.UNIVERSE_SMA_TOP_SQL),
    "observation_history": (jobs.observation_history, history.OBSERVATION_HISTORY_SQL),
    "load_withdrawal": (jobs.load_withdrawal, incremental.LAST_LOAD_WITHDRAWN_SQL),
    "sma_signal_stream": (jobs.sma_signal_stream, signals.LATEST_SIGNALS_SQL),
    "panel_loss_report": (jobs.panel_loss_report, panel.PANEL_LOSSES_SQL),
    "universe_prices_usd": (jobs.universe_prices_usd, currencies.PRICES_USD_SQL),
    "universe_sma_trades": (jobs.universe_sma_trades, crossover_results.SMA_TRADES_SQL),
    "universe_sma_portfolio": (jobs.universe_sma_portfolio, crossover_results.SMA_PORTFOLIO_SQL),
    "universe_sma_walk_forward": (jobs.universe_sma_walk_forward, crossover_results.SMA_WALK_FORWARD_SQL),
}

# Cleaning and per-series jobs also run on the copy with nulls and repeats.
ODD_CASES = [
    "clean_observations", "observation_quarantine", "load_reconciliation",
    "late_arrival_report", "revision_report", "load_change_impact", "series_coverage", "tick_daily_bars",
    "tick_hourly_bars", "panel_complete", "feature_frame", "scaler_stats", "universe_returns",
    "universe_direction_ols", "universe_histogram", "universe_sma_summary",
    "universe_sma_curves_summary_by_year", "observation_history", "panel_loss_report", "universe_prices_usd",
    "universe_sma_trades", "universe_sma_portfolio", "universe_sma_walk_forward",
    "load_withdrawal", "sma_signal_stream",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tiny_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, tiny_dir), duck(tiny_dir, sql), rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), duck(odd_dir, sql), rel=1e-7, abs_=1e-9)


def test_pair_correlation_top_with_many_small_blocks(spark, small_dir):
    from seriesflow.operators.pairs import pair_correlation_top
    from seriesflow.plans.study import Study
    got = pair_correlation_top(Study(spark, small_dir).universe_returns(), block=4)
    assert_same(got, duck(small_dir, universe.UNIVERSE_PAIR_CORR_TOP_SQL), rel=1e-7, abs_=1e-9)


def test_load_change_impact_creates_each_clean_value_once(spark, odd_dir):
    impact = jobs.load_change_impact(spark, odd_dir)
    totals = impact.groupBy().sum("series_dates", "created", "revised", "unchanged").first()
    assert totals[0] == totals[1] + totals[2] + totals[3]
    assert totals[1] == jobs.clean_observations(spark, odd_dir).count()



def test_crossover_years_add_up_to_the_summary(spark, tiny_dir):
    years = (jobs.universe_sma_curves_summary_by_year(spark, tiny_dir)
             .groupBy("series_code", "config_id")
             .agg(F.sum("rows").alias("year_rows"), F.sum("sma_pl").alias("year_pl")))
    total = jobs.universe_sma_summary(spark, tiny_dir).filter("rows > 0")
    joined = total.join(years, ["series_code", "config_id"], "full").collect()
    assert joined and len(joined) == total.count()
    for r in joined:
        assert r["rows"] == r["year_rows"]
        assert r["final_sma_pl"] == pytest.approx(r["year_pl"], rel=1e-9, abs=1e-9)
