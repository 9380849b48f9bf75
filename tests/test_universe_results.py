"""Jobs over every series against brute force on rows made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import numpy as np
import pytest

from seriesflow import jobs
from seriesflow.operators import backtest as bt
from seriesflow.operators import cleaning, cross_asset, crossover_results, currencies, history
from seriesflow.operators.pairs import pair_correlation_top

FIRST = dt.date(2015, 1, 1)


def day(i: int) -> dt.date:
    return FIRST + dt.timedelta(days=int(i))


def expected_forecast(rows: list[tuple], k: int) -> tuple:
    """One series by dense least squares; rows are (ret, dx, features) in date order."""
    n_test = -(-len(rows) // 5)
    ret, dx, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    train = slice(0, len(rows) - n_test)

    def scaled(a):
        spread = a[train].std(0)
        return (a - a[train].mean(0)) / np.where(spread == 0, 1, spread)

    label, x = np.sign(scaled(ret)), scaled(x)
    centre = x[train].mean(0)
    w = np.linalg.lstsq(x[train] - centre, label[train] - label[train].mean(), rcond=1e-6)[0]
    score = label[train].mean() + (x - centre) @ w
    prediction = np.where(np.abs(score) <= 1e-9, 0, np.sign(score))
    hit, test = prediction == label, slice(len(rows) - n_test, None)
    return (len(rows) - n_test, n_test, hit[train].mean(), hit[test].mean(), dx[test].sum(), (prediction * dx)[test].sum())


def test_cross_asset_forecasts_match_dense_least_squares(spark):
    rng = np.random.default_rng(3)
    names, k = ["a", "b", "c"], 3
    panel_days = [i for i in range(200) if i % 5]
    panel = {i: rng.normal(size=k).tolist() for i in panel_days}
    for i in panel:
        panel[i][2] = panel[i][0] * 2  # no unique weights
    returns, wanted = [], {}
    for code, length in (("long", 150), ("short", 6), ("two", 2), ("one", 1)):
        own = []
        for i in range(1, length + 1):
            ret, value = float(rng.normal()), float(100 + rng.normal())
            returns.append((code, day(i), day(i - 1), value, 100.0, ret))
            known = [p for p in panel_days if p <= i - 1]
            if known:
                own.append((ret, value - 100.0, panel[known[-1]]))
        if len(own) > 1:
            wanted[code] = expected_forecast(own, k)
    rows = cross_asset.forecast_rows(
        spark.createDataFrame(returns, "series_code string, dt date, prev_dt date, value double, prev_value double, ret double"),
        spark.createDataFrame([(day(i), *x) for i, x in panel.items()], "dt date, a double, b double, c double"),
        names, day(400))
    got = {r[0]: tuple(r)[1:] for r in cross_asset.forecast_results(rows, cross_asset.direction_fits(rows, k), k).collect()}
    assert set(got) == set(wanted) == {"long", "short"}
    for code, result in wanted.items():
        assert got[code] == pytest.approx(result)


def test_cross_asset_job_covers_every_series_with_train_rows(spark, tiny_dir):
    rows = jobs.universe_cross_asset_forecast(spark, tiny_dir).collect()
    assert rows and all(r.train_rows > 0 and 0 <= r.training <= 1 for r in rows)


def test_history_of_one_date(spark):
    def at(hour):
        return dt.datetime(2020, 1, 1, hour)

    loads = spark.createDataFrame([(1, at(5)), (2, at(3)), (3, None), (4, at(9))], "load_id long, finished_at timestamp")
    rows = [("S", FIRST, at(1), 1, 10.0), ("S", FIRST, at(2), 2, 20.0), ("S", FIRST, at(2), 2, 20.0),
            ("S", FIRST, at(7), 3, 20.0), ("S", FIRST, at(8), 4, 30.0)]
    accepted = spark.createDataFrame(rows, "code string, dt date, loaded_at timestamp, load_id long, num double")
    found = history.observation_history(accepted, loads)
    # Load 1 finishes after load 2 but its row arrived earlier, so it changes nothing; load 3 repeats the value.
    assert [tuple(r)[2:] for r in found.orderBy("version").collect()] == [(1, 20.0, at(3), at(9)), (2, 30.0, at(9), None)]
    known = {hour: [r.value for r in history.values_known_at(found, at(hour)).collect()] for hour in (2, 3, 8, 9)}
    assert known == {2: [], 3: [20.0], 8: [20.0], 9: [30.0]}


def test_rates_are_carried_forward_and_inverted(spark):
    catalog = spark.createDataFrame(
        [("A", "price", "daily", "EUR", "USD"), ("B", "price", "daily", "USD", "EUR"), ("J", "price", "daily", "USD", "JPY"),
         ("X", "price", "daily", None, "JPY"), ("E", "price", "daily", None, "EUR"), ("N", "price", "daily", None, "NOK"),
         ("U", "price", "daily", None, "USD"), ("R", "rate", "daily", None, "USD")],
        "series_code string, kind string, frequency string, base_ccy string, quote_ccy string")
    clean = spark.createDataFrame(
        [("A", day(2), 1.5), ("B", day(0), 9.0), ("J", day(0), 100.0), ("X", day(300), 500.0), ("E", day(1), 1.0),
         ("E", day(3), 2.0), ("N", day(3), 7.0), ("U", day(3), 3.0), ("R", day(3), 3.0)], "series_code string, dt date, value double")
    got = {(r.series_code, r.dt): (r.usd_rate, r.rate_dt, r.value_usd) for r in
           currencies.prices_usd(clean, catalog, day(100)).collect()}
    missing = (None, None, None)
    assert got[("X", day(300))] == missing  # after the last day that rates are carried to
    assert got[("E", day(1))] == missing and got[("E", day(3))] == (1.5, day(2), 3.0)
    assert got[("N", day(3))] == missing and got[("U", day(3))] == (1.0, day(3), 3.0)
    assert got[("J", day(0))] == (0.01, day(0), 1.0) and len(got) == 8


def test_settings_that_are_missing_or_too_long(spark):
    prices = spark.createDataFrame([("S", day(i), 1.0 + i) for i in range(5)], "series_code string, dt date, price double")
    none = bt.sma_backtests(prices, [], "price", ["series_code"])
    assert none.collect() == [] and bt.backtest_summary(none, [], ["series_code"], prices).collect() == []
    settings = [(1, 1, 2, "shift_position"), (2, 10, 1_000_000, "shift_position")]
    curves = bt.sma_backtests(prices, settings, "price", ["series_code"])
    found = {r.config_id: (r.rows, r.final_sma_pl) for r in
             bt.backtest_summary(curves, settings, ["series_code"], prices).collect()}
    assert found == {1: (3, 3.0), 2: (0, None)}
    trade = crossover_results.trades(curves).collect()
    assert [(t.opened_dt, t.closed_dt, t.days, t.pl, t.is_open) for t in trade] == [(day(1), day(4), 3, 3.0, True)]
    assert crossover_results.portfolio(none).collect() == crossover_results.walk_forward(none).collect() == []


def plan_of(frame) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        frame.explain()
    return printed.getvalue()


def test_back_test_rows_are_sorted_once_for_all_settings(spark):
    prices = spark.createDataFrame([("S", day(i), 1.0 + i) for i in range(5)], "series_code string, dt date, price double")
    settings = [(1, 1, 2, "shift_position"), (2, 1, 3, "shift_signal")]
    curves = bt.sma_backtests(prices, settings, "price", ["series_code"])
    assert plan_of(curves).count(" Sort [") == 1


@pytest.mark.parametrize("job", [
    jobs.universe_sma_trades, jobs.universe_sma_portfolio, jobs.universe_sma_walk_forward])
def test_results_do_not_store_the_daily_rows(spark, tiny_dir, tmp_path, job):
    spark.conf.set("seriesflow.workDir", str(tmp_path))
    try:
        assert job(spark, tiny_dir).count() > 0
    finally:
        spark.conf.unset("seriesflow.workDir")
    assert list(tmp_path.rglob("clean_observations")) and not list(tmp_path.rglob("universe_sma_curves"))


def test_pair_correlations_copy_no_returns(spark):
    rng = np.random.default_rng(5)
    rows = [(f"S{s}", day(i), float(rng.normal())) for s in range(12) for i in range(30) if (s + i) % 7]
    kept = []
    top = pair_correlation_top(
        spark.createDataFrame(rows, "series_code string, dt date, ret double"), k=2, min_common=5, block=3,
        keep=lambda blocks: kept.append(blocks.persist()) or kept[0])
    series = {code: {d: ret for c, d, ret in rows if c == code} for code, _, _ in rows}
    for r in top.collect():
        both = sorted(series[r.series_code].keys() & series[r.other_code].keys())
        x, y = ([series[c][d] for d in both] for c in (r.series_code, r.other_code))
        assert r.common == len(both) and r.corr == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert top.count() == 24
    assert sum(len(b.returns) for b in kept[0].collect()) <= 12 * 30 * 8


def test_the_panel_needs_only_its_own_series(spark, tiny_dir, tmp_path):
    spark.conf.set("seriesflow.workDir", str(tmp_path))
    try:
        assert jobs.usdjpy_level(spark, tiny_dir).count() > 0
    finally:
        spark.conf.unset("seriesflow.workDir")
    assert not list(tmp_path.rglob("clean_observations"))


def test_the_latest_rows_are_chosen_with_one_sort(spark):
    rows = spark.createDataFrame([("S", FIRST, dt.datetime(2020, 1, 1), 1, 2.0)],
                                 "code string, dt date, loaded_at timestamp, load_id long, num double")
    assert plan_of(cleaning.latest_per_key(rows)).count(" Sort [") == 1
