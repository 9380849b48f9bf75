"""Hand-made rows with known answers for the building blocks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seriesflow.config import PANEL_COLUMNS
from seriesflow.operators import backtest as bt
from seriesflow.functions.values import utc_date
from seriesflow.operators import cleaning, explore, features, linear, topk


def _dates(n, start=dt.date(2010, 1, 4)):
    return [start + dt.timedelta(days=i) for i in range(n)]


def _panel(spark, n=12, missing=None):
    rows = []
    for i, d in enumerate(_dates(n)):
        vals = [100.0 + i + k for k in range(len(PANEL_COLUMNS))]
        rows.append((d, *vals))
    schema = "dt date, " + ", ".join(f"{c} double" for c in PANEL_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_lag_grid_drops_exactly_four_rows(spark):
    f = features.feature_frame(features.returns_frame(_panel(spark, 12)))
    assert f.count() == 8
    first = f.orderBy("dt").first()
    assert first["dt"] == _dates(12)[4]
    assert first["fx_usdjpy_lag3"] == pytest.approx(101.0)


def test_missing_date_removes_the_date_and_next_difference_spans_gap(spark):
    # One observation of one series is absent on the third date.
    d = _dates(6)
    rows = []
    for i, day in enumerate(d):
        for k, c in enumerate(PANEL_COLUMNS):
            if c == "ir_usd" and i == 2:
                continue
            rows.append((c, day, float(10 + i * (k + 1))))
    scan = spark.createDataFrame(rows, "column_name string, dt date, value double")
    from seriesflow.operators import panel
    complete = panel.panel_complete(panel.panel_outer(scan))
    assert [r["dt"] for r in complete.orderBy("dt").collect()] == [d[0], d[1], d[3], d[4], d[5]]
    ret = features.returns_frame(complete).orderBy("dt").collect()
    # ir_usd is column 7 (k=6): value 10 + 6 * 7 on date 3 minus 10 + 1 * 7 on date 1.
    assert ret[2]["return_ir_usd"] == pytest.approx((10 + 3 * 7) - (10 + 1 * 7))


def test_sma_tie_gives_short_position_and_shift_signal_first_row(spark):
    prices = [1.0, 2.0, 3.0, 2.0, 2.0, 2.0, 5.0]
    frame = spark.createDataFrame(list(zip(_dates(len(prices)), prices)), "dt date, price double")
    shift_pos = bt.sma_backtest(frame, "price", 2, 3, bt.SHIFT_POSITION).orderBy("dt").collect()
    shift_sig = bt.sma_backtest(frame, "price", 2, 3, bt.SHIFT_SIGNAL).orderBy("dt").collect()
    # Rows with a full 3-row window start at index 2; shift_position drops that first row.
    assert len(shift_pos) == len(prices) - 3
    assert len(shift_sig) == len(prices) - 2
    assert shift_sig[0]["held_position"] == -1
    # Index 5: short = (2+2)/2 = 2, long = (2+2+2)/3 = 2 -> a tie gives -1.
    by_dt = {r["dt"]: r for r in shift_pos}
    assert by_dt[_dates(7)[5]]["signal_position"] == -1
    # Both timings hold the same position on shared dates.
    sig = {r["dt"]: r for r in shift_sig}
    for d, r in by_dt.items():
        assert r["held_position"] == sig[d]["held_position"]
        assert r["sma_pl"] == pytest.approx(sig[d]["sma_pl"])


def test_constant_column_scales_to_zero(spark):
    frame = spark.createDataFrame([(d, 5.0, float(i)) for i, d in enumerate(_dates(4))],
                                  "dt date, a double, b double")
    stats = features.scaler_stats(frame, ["a", "b"]).collect()
    by = {r["column"]: r for r in stats}
    assert by["a"]["std_pop"] == 0
    assert by["b"]["std_pop"] == pytest.approx((1.25) ** 0.5)
    scaled = features.scale_frame(frame, stats, ["a", "b"]).collect()
    assert all(r["a"] == 0 for r in scaled)


def test_histogram_maximum_in_last_bin_and_constant_widening(spark):
    vals = spark.createDataFrame([(float(v),) for v in [0.0, 1.0, 2.0, 10.0]], "v double")
    h = {r["bin"]: r for r in explore.histogram(vals, "v").collect()}
    assert len(h) == 100
    assert h[99]["count"] == 1 and h[0]["count"] == 1
    assert h[99]["upper"] == pytest.approx(10.0)
    assert sum(r["count"] for r in h.values()) == 4
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    hc = explore.histogram(const, "v").orderBy("bin").collect()
    assert hc[0]["lower"] == pytest.approx(2.5) and hc[-1]["upper"] == pytest.approx(3.5)
    assert sum(r["count"] for r in hc) == 2


def test_validation_reasons_and_missing_markers(spark):
    ts = dt.datetime(2015, 3, 2)
    catalog = spark.createDataFrame(
        [("AAA.DLY", None, "price", "log_diff", "daily"), ("RATE", None, "rate", "diff", "daily")],
        "series_code string, column_name string, kind string, transform string, frequency string")
    obs = spark.createDataFrame([
        (" aaa.dly ", ts, " 1,234.5 ", 1, ts),      # accepted after normalising
        ("AAA.DLY", ts, "n/A", 1, ts),              # missing marker: dropped silently
        ("ZZZ", ts, "1", 1, ts),                    # unknown series
        ("AAA.DLY", None, "1", 1, ts),              # missing time
        ("AAA.DLY", dt.datetime(2030, 1, 1), "1", 1, ts),  # outside the span
        ("AAA.DLY", ts, "12abc", 1, ts),            # unreadable text
        ("AAA.DLY", ts, "-3", 1, ts),               # price not above 0
        ("RATE", ts, "-0.25", 1, ts),               # negative rate is fine
    ], "series_code string, obs_ts timestamp, value string, load_id long, loaded_at timestamp")
    judged = cleaning.judge_rows(obs, catalog)
    reasons = [r["reason"] for r in judged.orderBy(F.monotonically_increasing_id()).collect()]
    assert reasons == [None, None, "unknown_series", "missing_time", "out_of_span",
                       "bad_value", "bad_value", None]
    clean = cleaning.latest_per_key(cleaning.accepted_rows(judged)).collect()
    assert sorted((r["series_code"], r["value"]) for r in clean) == [("AAA.DLY", 1234.5), ("RATE", -0.25)]


def test_winner_is_latest_arrival_then_load_then_value(spark):
    catalog = spark.createDataFrame([("S", "price", "log_diff", "daily")],
                                    "series_code string, kind string, transform string, frequency string")
    ts = dt.datetime(2012, 5, 1)
    t1, t2 = dt.datetime(2012, 5, 2), dt.datetime(2012, 6, 2)
    obs = spark.createDataFrame([
        ("S", ts, "1.0", 5, t1), ("S", ts, "3.0", 4, t2), ("S", ts, "2.0", 6, t2), ("S", ts, "2.5", 6, t2),
    ], "series_code string, obs_ts timestamp, value string, load_id long, loaded_at timestamp")
    judged = cleaning.judge_rows(obs, catalog)
    row = cleaning.latest_per_key(cleaning.accepted_rows(judged)).first()
    assert (row["value"], row["load_id"]) == (2.5, 6)


def test_top_k_equals_plain_ranking(spark):
    rows = [(g, f"s{i:03d}", float((i * 37) % 11)) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, code string, v double")
    got = topk.top_k(df, ["g"], [F.desc("v"), F.asc("code")], 7, "code", buckets=16)
    got = sorted((r["g"], r["rank"], r["code"]) for r in got.collect())
    want = []
    for g in range(3):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:7]
        want += [(g, k + 1, r[1]) for k, r in enumerate(ordered)]
    assert got == sorted(want)


@pytest.mark.parametrize("unit", [1e-12, 1.0, 1e11])
def test_crossover_of_very_small_and_very_large_prices(spark, unit):
    rows = [(dt.date(2020, 1, d), unit * p) for d, p in enumerate([1.0, 3.0, 2.0, 2.0, 5.0], 1)]
    frame = spark.createDataFrame(rows, "dt date, price double")
    got = bt.sma_backtests(frame, [(0, 1, 2, "shift_signal")]).orderBy("dt").collect()
    assert [r.sma_long / unit for r in got] == pytest.approx([2.0, 2.5, 2.0, 3.5])
    assert [r.signal_position for r in got] == [1, -1, -1, 1]


def test_a_constant_feature_gets_no_weight():
    x, y = [1.0, 2.0, 3.0], [1.0, -1.0, 1.0]
    columns = {"intercept": [1.0] * 3, "a": x, "flat": [7.0] * 3, "label": y}
    sums = {(p, q): sum(i * j for i, j in zip(columns[p], columns[q])) for p in columns for q in columns}
    weights = linear.ols_from_sums(sums, ["a", "flat"])
    assert weights["flat"] == pytest.approx(0) and weights["a"] == pytest.approx(0)
    assert weights["intercept"] == pytest.approx(1 / 3)


def test_utc_dates_in_another_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT timestamp'2020-01-02 00:00:00Z' AS ts")
        assert str(rows.select(utc_date(rows["ts"])).first()[0]) == "2020-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
