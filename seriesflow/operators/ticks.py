"""Daily and hourly open/high/low/close bars from the intraday tick series.

Two grouped aggregations, both partially aggregated on the map side: first
repeats of one (series, obs_ts) collapse to the latest arrival, then the
ticks of each UTC date (or UTC hour) reduce to open (earliest obs_ts), close
(latest), high, low and the tick count.  A tick series holding a large share of all
rows therefore never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.values import utc_date

from seriesflow.operators.cleaning import JUDGED_CTE


def distinct_ticks(accepted_ticks: DataFrame) -> DataFrame:
    """One row per (series, obs_ts): latest loaded_at, then larger value."""
    return (accepted_ticks.groupBy("code", "obs_ts")
            .agg(F.max(F.struct("loaded_at", "num")).alias("w"))
            .select("code", "obs_ts", utc_date(F.col("obs_ts")).alias("dt"),
                    F.col("w.num").alias("value")))


def bars(ticks: DataFrame, bar: str) -> DataFrame:
    """Per (series, bar column): open, high, low, close, number of ticks."""
    return (ticks.groupBy("code", bar).agg(
        F.min(F.struct("obs_ts", "value")).alias("first"),
        F.max(F.struct("obs_ts", "value")).alias("last"),
        F.max("value").alias("high"), F.min("value").alias("low"),
        F.count(F.lit(1)).alias("ticks"))
        .select(F.col("code").alias("series_code"), bar,
                F.col("first.value").alias("open"), "high", "low",
                F.col("last.value").alias("close"), "ticks"))


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Per (series, UTC date): open, high, low, close, number of ticks."""
    return bars(ticks, "dt")


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """Per (series, UTC hour start): open, high, low, close, number of ticks."""
    return bars(ticks.withColumn("hour_start", F.timestamp_seconds(F.floor(F.unix_micros("obs_ts") / 3_600_000_000) * 3600)),
                "hour_start")


def tick_daily_bars(accepted_ticks: DataFrame) -> DataFrame:
    """Daily bars of accepted intraday rows (validated, values present)."""
    return daily_bars(distinct_ticks(accepted_ticks))


def tick_hourly_bars(accepted_ticks: DataFrame) -> DataFrame:
    """Hourly bars of accepted intraday rows: the finer grain of the tick series."""
    return hourly_bars(distinct_ticks(accepted_ticks))


TICK_DAILY_BARS_SQL = "WITH" + JUDGED_CTE.replace(
    "frequency = 'daily'", "frequency = 'intraday'") + """,
ticks AS (
  SELECT code, obs_ts, CAST(timezone('UTC', obs_ts) AS DATE) AS dt,
         arg_max(num, (loaded_at, num)) AS value
  FROM accepted GROUP BY code, obs_ts
)
SELECT code AS series_code, dt,
       arg_min(value, obs_ts) AS open, max(value) AS high, min(value) AS low,
       arg_max(value, obs_ts) AS close, count(*) AS ticks
FROM ticks GROUP BY code, dt"""


TICK_HOURLY_BARS_SQL = "WITH" + JUDGED_CTE.replace(
    "frequency = 'daily'", "frequency = 'intraday'") + """,
ticks AS (
  SELECT code, obs_ts, arg_max(num, (loaded_at, num)) AS value
  FROM accepted GROUP BY code, obs_ts
)
SELECT code AS series_code, date_trunc('hour', timezone('UTC', obs_ts)) AS hour_start,
       arg_min(value, obs_ts) AS open, max(value) AS high, min(value) AS low,
       arg_max(value, obs_ts) AS close, count(*) AS ticks
FROM ticks GROUP BY code, date_trunc('hour', timezone('UTC', obs_ts))"""
