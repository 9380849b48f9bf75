"""Moving-average crossover and model-driven strategy back-tests.

Crossover: sma_short / sma_long are means over the current and previous
short-1 / long-1 rows (NULL until the window is full); rows without a full
long window are dropped; the signal is +1 when short > long, else -1 (ties
and missing give -1).  Two timings of the position held on a date:

* 'shift_position': the previous remaining row's signal; the first
  remaining row holds nothing and is dropped.
* 'shift_signal': +1 when the previous remaining row's short > long, else
  -1; the first remaining row is kept with -1.

On every date both emit they hold the same position.  base is the price
change from the previous row of the whole series, so it is defined on the
first remaining row.  P&L = held position * base; cumulative columns are
running sums in date order.

Many settings run in one pass: the window sums, positions and running results
of all settings are columns of one window specification (one sort per series,
running sums differenced by lag).  Only then is each row copied once per
setting, so the copies are neither sorted nor shuffled.  Every window runs per
series over at most one row per date of the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.operators.features import FEATURES_CTE


SHIFT_POSITION = "shift_position"
SHIFT_SIGNAL = "shift_signal"


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("dt") if keys else Window.orderBy("dt")


# Prices are summed as exact decimals so window sums do not depend on
# summation order and equal windows compare equal.  A window sum (at most
# 31 digits) times a window length (at most 5 digits) still fits in 38.
# Each series is first scaled by a power of ten that puts its largest price
# between 10^9 and 10^10, so prices of any size keep 15 digits.
PRICE_DECIMAL = "decimal(20,10)"
WIDTH_DECIMAL = "decimal(5,0)"
RUNNING_DECIMAL = "decimal(30,10)"  # Spark widens a decimal sum by 10 digits
MAX_WINDOW = 99_999


def price_scale(price: str, w: Window):
    """The power of ten that all prices of a series are multiplied by before they are summed."""
    largest = F.max(F.abs(price)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.coalesce(F.pow(F.lit(10.0), 9 - F.floor(F.log10(F.when(largest > 0, largest)))), F.lit(1.0))


def with_rolling_sums(frame: DataFrame, price: str, windows, w: Window) -> DataFrame:
    """Adds scale (see `price_scale`) and, per n, sum_n: the exact decimal sum of the scaled current and previous n-1 rows.

    sum_n is NULL until n rows exist.  A running decimal sum is incremental (one
    pass per series); the sum of the last n rows is the difference of two running
    sums, read with lag on the same ordering.  A sliding frame would instead
    re-aggregate all n rows for every row.
    """
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scaled = F.round(F.col(price) * F.col("scale"), 5).cast(PRICE_DECIMAL)
    running = frame.withColumn("scale", price_scale(price, w)).withColumns({
        "_running": F.sum(scaled).over(so_far), "_count": F.count(price).over(so_far)})
    sums = {}
    for n in windows:
        before = F.coalesce(F.lag("_running", n).over(w), F.lit(0).cast(RUNNING_DECIMAL))
        before_count = F.coalesce(F.lag("_count", n).over(w), F.lit(0))
        sums[f"sum_{n}"] = F.when(F.col("_count") - before_count == n, F.col("_running") - before)
    return running.withColumns(sums).drop("_running", "_count")


def _mean(n: int):
    return (F.col(f"sum_{n}") / F.lit(n)).cast("double") / F.col("scale")


def moving_averages(frame: DataFrame, price: str, short: int, long: int,
                    keys: list[str] | None = None) -> DataFrame:
    """(keys, dt, price, sma_short, sma_long) over all rows of `frame`."""
    keys = keys or []
    sums = with_rolling_sums(frame.select(*keys, "dt", price), price, sorted({short, long}), _w(keys))
    return sums.select(*keys, "dt", price, _mean(short).alias("sma_short"), _mean(long).alias("sma_long"))


def read_settings(configs: DataFrame) -> list[tuple]:
    """The settings as (config_id, short, long, timing); they do not grow with the data and become part of the plan."""
    rows = configs.select("config_id", "short_window", "long_window", "timing").collect()
    return sorted((r[0], r[1], r[2], r[3]) for r in rows)


def _settings_column(settings: list[tuple]):
    if not settings:
        return F.array().cast("array<struct<config_id:bigint,short_window:int,long_window:int,timing:string>>")
    return F.array(*[
        F.struct(F.lit(c).cast("bigint").alias("config_id"),
                 F.lit(s).cast("int").alias("short_window"),
                 F.lit(lo).cast("int").alias("long_window"),
                 F.lit(t).alias("timing"))
        for c, s, lo, t in settings])


def sma_backtests(frame: DataFrame, settings: list[tuple], price: str = "price",
                  keys: list[str] | None = None) -> DataFrame:
    """Per-date back-test rows of every setting (config_id, short, long, timing).

    Output: keys, config_id, timing, prev_dt, prev_price, dt, price, sma_short, sma_long,
    signal_position, held_position, base, sma_pl, cum_base, cum_sma_pl, run.  run counts the
    changes of the held position so far, so it numbers the trades of a setting.  A setting whose
    long window exceeds the dates of a series has no rows, and no settings give an empty table.
    """
    keys = keys or []
    # A series has at most one row per day, so longer windows than MAX_WINDOW (over 270 years) are never full.
    usable = [setting for setting in settings if setting[2] <= MAX_WINDOW]
    if not usable:
        usable, frame = [(0, 1, 2, SHIFT_POSITION)], frame.limit(0)
    settings = usable
    windows = sorted({s for _, s, _, _ in settings} | {lo for _, _, lo, _ in settings})
    if windows[0] < 1:
        raise ValueError("window lengths start at 1")
    w = _w(keys)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    numbers = range(len(settings))

    def per_setting(name: str, make) -> dict:
        return {f"{name}_{i}": make(i) for i in numbers}

    # Ties compare exactly (sums cross-multiplied by the other window length).
    def above(i: int):
        _, short, long, _ = settings[i]
        sum_short, sum_long = F.col(f"sum_{short}"), F.col(f"sum_{long}")
        crossed = sum_short * F.lit(long).cast(WIDTH_DECIMAL) > sum_long * F.lit(short).cast(WIDTH_DECIMAL)
        return F.when(sum_long.isNotNull(), F.coalesce(crossed, F.lit(False)))

    def held(i: int):
        was_above = F.col(f"was_above_{i}")
        position = F.when(was_above, 1).when(~was_above, -1)
        if settings[i][3] != SHIFT_POSITION:
            position = F.coalesce(position, F.lit(-1))
        return F.when(F.col(f"above_{i}").isNotNull(), position)

    def before(column: str):
        return F.last(column, ignorenulls=True).over(earlier)

    rows = frame.select(
        *keys, "dt", F.col(price).alias("price"), (F.col(price) - F.lag(price).over(w)).alias("base"),
        F.lag("dt").over(w).alias("prev_dt"), F.lag(price).over(w).alias("prev_price"))
    rows = with_rolling_sums(rows, "price", windows, w)
    rows = rows.withColumns(per_setting("above", above))
    rows = rows.withColumns(per_setting("was_above", lambda i: before(f"above_{i}")))
    rows = rows.withColumns(per_setting("held", held))
    rows = rows.withColumns(
        per_setting("cum_base", lambda i: F.sum(F.when(F.col(f"held_{i}").isNotNull(), F.col("base"))).over(so_far))
        | per_setting("cum_sma_pl", lambda i: F.sum(F.col(f"held_{i}") * F.col("base")).over(so_far))
        | per_setting("was_held", lambda i: before(f"held_{i}")))
    rows = rows.withColumns(per_setting(
        "run", lambda i: F.count_if(F.col(f"held_{i}") != F.col(f"was_held_{i}")).over(so_far)))

    # Each row is copied per setting only now, and picks that setting's columns, so nothing is sorted after it.
    def pick(make):
        chosen = F.when(F.col("setting") == 0, make(0))
        for i in numbers[1:]:
            chosen = chosen.when(F.col("setting") == i, make(i))
        return chosen

    def own(name: str):
        return pick(lambda i: F.col(f"{name}_{i}")).alias(name)

    rows = rows.withColumn("setting", F.explode(F.array(*map(F.lit, numbers)))).where(own("held").isNotNull())
    return rows.select(
        *keys, pick(lambda i: F.lit(settings[i][0])).cast("bigint").alias("config_id"),
        pick(lambda i: F.lit(settings[i][3])).alias("timing"), "prev_dt", "prev_price", "dt", "price",
        pick(lambda i: _mean(settings[i][1])).alias("sma_short"), pick(lambda i: _mean(settings[i][2])).alias("sma_long"),
        F.when(own("above"), 1).otherwise(-1).alias("signal_position"), own("held").alias("held_position"),
        "base", (own("held") * F.col("base")).alias("sma_pl"), own("cum_base"), own("cum_sma_pl"), own("run"))


def sma_backtest(frame: DataFrame, price: str, short: int, long: int,
                 timing: str = SHIFT_POSITION, keys: list[str] | None = None) -> DataFrame:
    """Back-test rows of one crossover setting (see module docstring)."""
    out = sma_backtests(frame, [(0, short, long, timing)], price, keys)
    cols = [*(keys or []), "dt", "price", "sma_short", "sma_long"]
    if timing == SHIFT_POSITION:
        cols.append("signal_position")
    cols += ["held_position", "base", "sma_pl", "cum_base", "cum_sma_pl"]
    return out.select(*cols)


def backtest_summary(curves: DataFrame, settings: list[tuple],
                     keys: list[str] | None = None, universe: DataFrame | None = None) -> DataFrame:
    """Final results per (keys, setting); a setting with no rows gives rows 0.

    `universe` lists the key values that must appear (every series), so a
    series too short for a setting still has its row.
    """
    keys = keys or []
    agg = curves.groupBy(*keys, "config_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("base").alias("final_base"),
        F.sum("sma_pl").alias("final_sma_pl"),
        F.avg((F.col("held_position") == 1).cast("double")).alias("long_share"))
    if keys:
        grid = universe.select(*keys).distinct()
    else:
        grid = curves.sparkSession.range(1).select()
    grid = grid.withColumn("cfg", F.explode(_settings_column(settings))).select(
        *keys, "cfg.*")
    out = grid.join(agg, [*keys, "config_id"], "left")
    return out.withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))


def yearly_summary(curves: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Results per (keys, setting, calendar year) of the held dates.

    rows, base_pl and sma_pl are the year's share of the final figures, so
    the years of a (keys, setting) add up to its backtest_summary row.
    """
    keys = keys or []
    return curves.groupBy(*keys, "config_id", F.year("dt").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("base").alias("base_pl"),
        F.sum("sma_pl").alias("sma_pl"),
        F.avg((F.col("held_position") == 1).cast("double")).alias("long_share"))


def price_changes(frame: DataFrame, price: str = "fx_usdjpy") -> DataFrame:
    """(dt, split, price, prev_dt, prev_price, dx) over the prepared frame."""
    w = Window.orderBy("dt")
    return frame.select(
        "dt", "split", F.col(price).alias("price"),
        F.lag("dt").over(w).alias("prev_dt"),
        F.lag(price).over(w).alias("prev_price"),
        (F.col(price) - F.lag(price).over(w)).alias("dx"))


def model_pnl(changes: DataFrame, predictions: DataFrame) -> DataFrame:
    """(dt, strategy, pl) on test dates: base = dx, model = prediction * dx."""
    test = changes.filter(F.col("split") == "test")
    base = test.select("dt", F.lit("base").alias("strategy"), F.col("dx").alias("pl"))
    preds = predictions.filter(F.col("split") == "test").select("dt", "model", "prediction")
    models = (preds.join(test.select("dt", "dx"), "dt", "inner")
              .select("dt", F.col("model").alias("strategy"),
                      (F.col("prediction") * F.col("dx")).alias("pl")))
    return base.unionByName(models)


def cumulative_pnl(pnl: DataFrame) -> DataFrame:
    """Adds cum_pl, the running sum of pl per strategy in date order."""
    w = Window.partitionBy("strategy").orderBy("dt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return pnl.select("dt", "strategy", "pl", F.sum("pl").over(w).alias("cum_pl"))


def leaderboard(pnl: DataFrame, scores: DataFrame) -> DataFrame:
    """(strategy, final_pl, rank, test_accuracy); rank 1 = largest final_pl."""
    final = pnl.groupBy("strategy").agg(F.sum("pl").alias("final_pl"))
    ranked = final.withColumn("rank", F.rank().over(Window.orderBy(F.desc("final_pl"))))
    acc = scores.select(F.col("model").alias("strategy"), F.col("test").alias("test_accuracy"))
    return (ranked.join(acc, "strategy", "left")
            .select("strategy", "final_pl", F.col("rank").cast("int").alias("rank"),
                    "test_accuracy"))


def cashflows(changes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Dated cash flows of each strategy's positions over the test period.

    With test dates t1..tm and t0 the row before t1: at t0 the position
    theta1 is bought (-theta1 * X(t0)); at ti it changes to theta(i+1)
    ((theta_i - theta_(i+1)) * X(ti)); at tm it is closed (theta_m * X(tm)).
    The flows of a strategy sum to its final P&L.
    """
    test = changes.filter(F.col("split") == "test")
    base = test.select("dt", F.lit("base").alias("strategy"), F.lit(1.0).alias("theta"))
    preds = (predictions.filter(F.col("split") == "test")
             .select("dt", F.col("model").alias("strategy"), F.col("prediction").alias("theta")))
    positions = base.unionByName(preds).join(
        test.select("dt", "price", "prev_dt", "prev_price"), "dt", "inner")
    w = Window.partitionBy("strategy").orderBy("dt")
    positions = positions.select(
        "*", F.lead("theta").over(w).alias("next_theta"),
        F.row_number().over(w).alias("i"))
    flows = positions.select(
        "strategy", "dt",
        ((F.col("theta") - F.coalesce(F.col("next_theta"), F.lit(0.0))) * F.col("price"))
        .alias("cash_flow"))
    opening = positions.filter(F.col("i") == 1).select(
        "strategy", F.col("prev_dt").alias("dt"),
        (-F.col("theta") * F.col("prev_price")).alias("cash_flow"))
    return opening.unionByName(flows)


# Reference SQL.  `sma_curves_sql` renders the crossover rules for a
# relation of (series_code, dt, price) rows and a relation of settings.
def sma_curves_sql(prices: str, settings: str) -> str:
    """CTE text defining `curves` from `prices` and `settings` relations."""
    frame = "ROWS BETWEEN {n} - 1 PRECEDING AND CURRENT ROW"
    part = "PARTITION BY series_code, config_id ORDER BY dt"
    return f"""
pb AS (
  SELECT series_code, dt, price,
         price - lag(price) OVER (PARTITION BY series_code ORDER BY dt) AS base
  FROM {prices}
),
pc AS (
  SELECT p.*, s.config_id, s.short_window, s.long_window, s.timing
  FROM pb p CROSS JOIN {settings} s
),
ss AS (
  SELECT *,
    CASE WHEN count(price) OVER ({part} {frame.format(n='short_window')}) = short_window
         THEN sum(CAST(price AS DECIMAL(20,10))) OVER ({part} {frame.format(n='short_window')})
         END AS sum_short,
    CASE WHEN count(price) OVER ({part} {frame.format(n='long_window')}) = long_window
         THEN sum(CAST(price AS DECIMAL(20,10))) OVER ({part} {frame.format(n='long_window')})
         END AS sum_long
  FROM pc
),
sm AS (
  SELECT *, CAST(sum_short AS DOUBLE) / short_window AS sma_short,
         CAST(sum_long AS DOUBLE) / long_window AS sma_long,
         coalesce(sum_short * CAST(long_window AS DECIMAL(5,0))
                  > sum_long * CAST(short_window AS DECIMAL(5,0)), false) AS above
  FROM ss
),
pos AS (
  SELECT *, CASE WHEN above THEN 1 ELSE -1 END AS signal_position
  FROM sm WHERE sma_long IS NOT NULL
),
held AS (
  SELECT *,
    CASE WHEN timing = 'shift_position' THEN lag(signal_position) OVER ({part})
         ELSE CASE WHEN lag(above) OVER ({part}) THEN 1 ELSE -1 END END AS held_position
  FROM pos
),
kept AS (
  SELECT * FROM held WHERE timing <> 'shift_position' OR held_position IS NOT NULL
),
curves AS (
  SELECT series_code, config_id, timing, dt, price, sma_short, sma_long,
         CAST(signal_position AS INTEGER) AS signal_position,
         CAST(held_position AS INTEGER) AS held_position, base,
         held_position * base AS sma_pl,
         sum(base) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_base,
         sum(held_position * base) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cum_sma_pl
  FROM kept
)"""



_USDJPY_PRICES = """usdjpy_prices AS (
  SELECT 'USDJPY' AS series_code, dt, fx_usdjpy AS price FROM features
)"""


def _single_setting(short: int, long: int, timing: str) -> str:
    return (f"one_setting AS (SELECT CAST(0 AS BIGINT) AS config_id, {short} AS short_window, "
            f"{long} AS long_window, '{timing}' AS timing)")


SMA_BACKTEST_SQL = ("WITH" + FEATURES_CTE + ",\n" + _USDJPY_PRICES + ",\n"
                    + _single_setting(25, 250, SHIFT_POSITION) + ","
                    + sma_curves_sql("usdjpy_prices", "one_setting") + """
SELECT dt, price, sma_short, sma_long, signal_position, held_position, base, sma_pl,
       cum_base, cum_sma_pl FROM curves""")

SMA_BACKTEST_SHIFT_SIGNAL_SQL = ("WITH" + FEATURES_CTE + ",\n" + _USDJPY_PRICES + ",\n"
                                 + _single_setting(25, 250, SHIFT_SIGNAL) + ","
                                 + sma_curves_sql("usdjpy_prices", "one_setting") + """
SELECT dt, price, sma_short, sma_long, held_position, base, sma_pl, cum_base, cum_sma_pl
FROM curves""")

SMA_CONFIG_SWEEP_SQL = ("WITH" + FEATURES_CTE + ",\n" + _USDJPY_PRICES + ","
                        + sma_curves_sql("usdjpy_prices", "sma_configs") + """,
agg AS (
  SELECT config_id, count(*) AS rows, sum(base) AS final_base, sum(sma_pl) AS final_sma_pl,
         avg(CASE WHEN held_position = 1 THEN 1.0 ELSE 0.0 END) AS long_share
  FROM curves GROUP BY config_id
)
SELECT s.config_id, s.short_window, s.long_window, s.timing, coalesce(a.rows, 0) AS rows,
       a.final_base, a.final_sma_pl, a.long_share
FROM sma_configs s LEFT JOIN agg a ON a.config_id = s.config_id""")

USDJPY_MOVING_AVERAGES_SQL = "WITH" + FEATURES_CTE + """
SELECT dt, fx_usdjpy,
  CASE WHEN count(fx_usdjpy) OVER (ORDER BY dt ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) = 25
       THEN avg(fx_usdjpy) OVER (ORDER BY dt ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) END AS sma_short,
  CASE WHEN count(fx_usdjpy) OVER (ORDER BY dt ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) = 250
       THEN avg(fx_usdjpy) OVER (ORDER BY dt ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) END AS sma_long
FROM features"""
