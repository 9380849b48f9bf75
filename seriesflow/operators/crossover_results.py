"""What the crossover back-tests of every series add up to: trades, a portfolio, and yearly choices.

All functions take the daily rows of `backtest.sma_backtests` with the key
series_code.  Windows run over the dates or years of one series and setting, or of
one portfolio, so a partition is bounded by the span, however many series there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.operators.universe import UNIVERSE_SMA_CTE

TIE = 1e-9  # results this close, as a share of the highest price, count as equal


def trades(curves: DataFrame) -> DataFrame:
    """One row per trade: a longest run of dates of a series and setting with one held position.

    A trade opens at the price of the series' date before the run and closes at
    that of its last date.  is_open marks the last trade, which the data's end cuts off.
    """
    rows = curves.groupBy("series_code", "config_id", "run").agg(
        F.min("prev_dt").alias("opened_dt"), F.max("dt").alias("closed_dt"),
        F.first("held_position").alias("position"), F.count("*").alias("days"),
        F.min_by("prev_price", "dt").alias("open_price"), F.max_by("price", "dt").alias("close_price"),
        F.sum("sma_pl").alias("pl"))
    last = F.lead("run").over(Window.partitionBy("series_code", "config_id").orderBy("run")).isNull()
    return rows.withColumn("is_open", last).drop("run")


def portfolio(curves: DataFrame) -> DataFrame:
    """Per setting and date: the mean return of all series with a row, its running sum and the drawdown.

    Returns are P&L as a share of the previous price.  They are added, not
    compounded.  The drawdown is measured from the highest running sum so far, at least 0.
    """
    daily = curves.groupBy("config_id", "dt").agg(
        F.count("*").alias("series"), F.avg(F.col("sma_pl") / F.col("prev_price")).alias("portfolio_return"),
        F.avg(F.col("base") / F.col("prev_price")).alias("base_return"))
    w = Window.partitionBy("config_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn("cum_return", F.sum("portfolio_return").over(w))
    peak = F.greatest(F.max("cum_return").over(w), F.lit(0.0))
    return running.withColumn("drawdown", peak - F.col("cum_return"))


def walk_forward(curves: DataFrame) -> DataFrame:
    """Per series and year: the setting that did best in earlier years, and how it did in that year.

    Candidates have rows before the year and in it.  Equal results (see TIE) give
    the smallest config_id.  hindsight_pl is the best that any candidate did in the year.
    """
    years = curves.groupBy("series_code", "config_id", F.year("dt").alias("year")).agg(
        F.sum("sma_pl").alias("pl"), F.sum("base").alias("base_pl"), F.max("price").alias("price"))
    earlier = Window.partitionBy("series_code", "config_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    top_price = F.max("price").over(Window.partitionBy("series_code"))
    candidates = years.select("*", F.sum("pl").over(earlier).alias("past_pl"), (TIE * top_price).alias("tie")).where(
        "past_pl IS NOT NULL")
    choice = Window.partitionBy("series_code", "year")
    near_best = candidates.select(
        "*", F.max("pl").over(choice).alias("hindsight_pl"), F.max("past_pl").over(choice).alias("best")).where(
        F.col("past_pl") >= F.col("best") - F.col("tie"))
    chosen = F.min_by(F.struct("config_id", "past_pl", "pl", "base_pl", "hindsight_pl"), "config_id").alias("c")
    return near_best.groupBy("series_code", "year").agg(chosen).select("series_code", "year", "c.*")


_CURVES = UNIVERSE_SMA_CTE + """,
previous AS (
  SELECT series_code, dt, lag(dt) OVER (PARTITION BY series_code ORDER BY dt) AS prev_dt,
         lag(price) OVER (PARTITION BY series_code ORDER BY dt) AS prev_price
  FROM price_rows
),
held_rows AS (SELECT c.*, p.prev_dt, p.prev_price FROM curves c JOIN previous p USING (series_code, dt))"""

SMA_TRADES_SQL = _CURVES + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY series_code, config_id ORDER BY dt)
            - row_number() OVER (PARTITION BY series_code, config_id, held_position ORDER BY dt) AS island
  FROM held_rows
)
SELECT series_code, config_id, min(prev_dt) AS opened_dt, max(dt) AS closed_dt, held_position AS position,
       count(*) AS days, arg_min(prev_price, dt) AS open_price, arg_max(price, dt) AS close_price, sum(sma_pl) AS pl,
       max(dt) = max(max(dt)) OVER (PARTITION BY series_code, config_id) AS is_open
FROM numbered GROUP BY series_code, config_id, held_position, island"""

SMA_PORTFOLIO_SQL = _CURVES + """,
daily AS (
  SELECT config_id, dt, count(*) AS series, avg(sma_pl / prev_price) AS portfolio_return,
         avg(base / prev_price) AS base_return
  FROM held_rows GROUP BY config_id, dt
),
running AS (SELECT *, sum(portfolio_return) OVER (PARTITION BY config_id ORDER BY dt) AS cum_return FROM daily)
SELECT *, greatest(max(cum_return) OVER (PARTITION BY config_id ORDER BY dt), 0) - cum_return AS drawdown FROM running"""

SMA_WALK_FORWARD_SQL = _CURVES + """,
years AS (SELECT DISTINCT year(dt) AS year FROM held_rows),
candidates AS (
  SELECT series_code, config_id, CAST(y.year AS INTEGER) AS year,
         sum(sma_pl) FILTER (WHERE year(dt) < y.year) AS past_pl, sum(sma_pl) FILTER (WHERE year(dt) = y.year) AS pl,
         sum(base) FILTER (WHERE year(dt) = y.year) AS base_pl
  FROM held_rows CROSS JOIN years y GROUP BY series_code, config_id, y.year
),
eligible AS (SELECT * FROM candidates WHERE past_pl IS NOT NULL AND pl IS NOT NULL),
tops AS (SELECT series_code, max(price) AS top_price FROM price_rows GROUP BY series_code),
bests AS (SELECT series_code, year, max(past_pl) AS best, max(pl) AS hindsight_pl FROM eligible GROUP BY series_code, year)
SELECT e.series_code, e.year, e.config_id, e.past_pl, e.pl, e.base_pl, b.hindsight_pl
FROM eligible e JOIN bests b USING (series_code, year) JOIN tops t USING (series_code)
WHERE e.past_pl >= b.best - 1e-9 * t.top_price
QUALIFY row_number() OVER (PARTITION BY e.series_code, e.year ORDER BY e.config_id) = 1"""
