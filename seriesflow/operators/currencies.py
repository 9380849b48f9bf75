"""Prices in US dollars, by the latest exchange rate on or before each date.

A currency's rate comes from its pair with the dollar.  Each rate is first carried
forward to every later day until the next one.  So the join is an equality on
currency and date: however many series one currency has, their rows spread over
the days of the span.  The carried table has at most one row per currency and day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.operators.cleaning import JUDGED_CTE

USD = "USD"


def carried_forward(rows: DataFrame, last_day: _dt.date, keys: list[str] | None = None) -> DataFrame:
    """Rows of (keys, dt, ...) for every day dt, each with the values of the latest date on or before it.

    That date is from_dt.  The last values go on until `last_day`.
    """
    until = F.date_sub(F.lead("dt").over(Window.partitionBy(*(keys or [])).orderBy("dt")), 1)
    days = F.sequence("dt", F.coalesce("until", F.greatest("dt", F.lit(last_day))))
    return rows.withColumn("until", until).select(
        *(c for c in rows.columns if c != "dt"), F.col("dt").alias("from_dt"), F.explode(days).alias("dt"))


def usd_pairs(catalog: DataFrame) -> DataFrame:
    """(series_code, ccy, inverted): the pair that gives the dollar rate of each currency.

    The dollar is the base of inverted pairs.  Of several pairs the one with the
    smallest code is used.
    """
    pairs = catalog.where((F.col("kind") == "price") & (F.col("frequency") == "daily"))
    inverted = F.col("base_ccy") == USD
    of = F.when(inverted, F.col("quote_ccy")).when(F.col("quote_ccy") == USD, F.col("base_ccy"))
    return pairs.select("series_code", of.alias("ccy"), inverted.alias("inverted")).where(
        F.col("ccy") != USD).groupBy("ccy").agg(F.min(F.struct("series_code", "inverted")).alias("p")).select("p.*", "ccy")


def prices_usd(clean: DataFrame, catalog: DataFrame, last_day: _dt.date) -> DataFrame:
    """Every clean price with its dollar rate, the rate's date and its dollar value; NULL where there is no rate."""
    used = clean.join(usd_pairs(catalog), "series_code").select(
        "ccy", "dt", F.when(F.col("inverted"), 1 / F.col("value")).otherwise(F.col("value")).alias("rate"))
    rates = carried_forward(used, last_day, ["ccy"]).withColumnRenamed("ccy", "quote_ccy")
    prices = clean.join(catalog.where("kind = 'price'").select("series_code", "quote_ccy"), "series_code")
    dollar = F.col("quote_ccy") == USD
    return prices.join(rates, ["quote_ccy", "dt"], "left").select(
        "series_code", "dt", "value", "quote_ccy",
        F.when(dollar, 1.0).otherwise(F.col("rate")).alias("usd_rate"),
        F.when(dollar, F.col("dt")).otherwise(F.col("from_dt")).alias("rate_dt")).withColumn(
            "value_usd", F.col("value") * F.col("usd_rate"))


PRICES_USD_SQL = "WITH" + JUDGED_CTE + """,
usd_pairs AS (
  SELECT ccy, min(series_code) AS pair FROM (
    SELECT series_code, CASE WHEN base_ccy = 'USD' THEN quote_ccy ELSE base_ccy END AS ccy
    FROM series_catalog
    WHERE kind = 'price' AND frequency = 'daily' AND base_ccy IS NOT NULL
      AND (base_ccy = 'USD') <> (quote_ccy = 'USD'))
  GROUP BY ccy
),
usd_rates AS (
  SELECT p.ccy, k.dt AS rate_dt, CASE WHEN c.base_ccy = 'USD' THEN 1 / k.value ELSE k.value END AS rate
  FROM usd_pairs p JOIN series_catalog c ON c.series_code = p.pair JOIN clean k ON k.series_code = p.pair
),
priced AS (
  SELECT k.series_code, k.dt, k.value, c.quote_ccy
  FROM clean k JOIN series_catalog c ON c.series_code = k.series_code WHERE c.kind = 'price'
),
rated AS (
  SELECT p.*, CASE WHEN p.quote_ccy = 'USD' THEN 1.0 ELSE r.rate END AS usd_rate,
         CASE WHEN p.quote_ccy = 'USD' THEN p.dt ELSE r.rate_dt END AS rate_dt
  FROM priced p ASOF LEFT JOIN usd_rates r ON r.ccy = p.quote_ccy AND r.rate_dt <= p.dt
)
SELECT series_code, dt, value, quote_ccy, usd_rate, rate_dt, value * usd_rate AS value_usd FROM rated"""
