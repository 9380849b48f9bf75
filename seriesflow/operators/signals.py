"""The crossover position to hold into the next date, from the latest dates of each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.operators.universe import UNIVERSE_SMA_CTE

EQUAL = 1e-12  # means that differ by less than this share count as equal


def latest_signals(prices: DataFrame, settings: DataFrame) -> DataFrame:
    """(series_code, config_id, dt, sma_short, sma_long, position) for each series with enough dates for a setting.

    `prices` has series_code, dt and price, and `settings` config_id, short_window and
    long_window.  Only the dates of a series' longest window are compared with the settings.
    """
    age = F.row_number().over(Window.partitionBy("series_code").orderBy(F.desc("dt")))
    windows = settings.select("config_id", "short_window", "long_window")
    rows = prices.withColumn("age", age).join(windows, F.col("age") <= F.col("long_window"))
    means = rows.groupBy("series_code", "config_id", "long_window").agg(
        F.max("dt").alias("dt"), F.avg(F.when(F.col("age") <= F.col("short_window"), F.col("price"))).alias("sma_short"),
        F.avg("price").alias("sma_long"), F.count("*").alias("dates"))
    above = F.col("sma_short") - F.col("sma_long") > EQUAL * F.abs("sma_long")
    return means.where("dates = long_window").select(
        "series_code", "config_id", "dt", "sma_short", "sma_long", F.when(above, 1).otherwise(-1).alias("position"))


LATEST_SIGNALS_SQL = UNIVERSE_SMA_CTE + """,
aged AS (SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY dt DESC) AS age FROM price_rows),
means AS (
  SELECT a.series_code, s.config_id, max(a.dt) AS dt, avg(a.price) FILTER (WHERE a.age <= s.short_window) AS sma_short,
         avg(a.price) AS sma_long
  FROM aged a JOIN sma_configs s ON a.age <= s.long_window
  GROUP BY a.series_code, s.config_id, s.long_window HAVING count(*) = s.long_window
)
SELECT *, CASE WHEN sma_short - sma_long > 1e-12 * abs(sma_long) THEN 1 ELSE -1 END AS position FROM means"""
