"""Data-quality reports over raw loads and observations.

load_reconciliation compares declared with delivered row counts per load;
late_arrival_report measures arrival delay per series; revision_report lists
series dates whose value changed between deliveries; load_change_impact
counts, per complete load, the series dates it created, revised or repeated;
series_coverage summarises the date coverage of each clean series.  All are
grouped aggregations (partial aggregation on the map side).  series_coverage
adds one per-series window, whose partitions hold at most one row per
business date of the span; load_change_impact adds one window per
(series, date), whose partitions hold one row per delivering load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.values import day_fraction, normalised_code
from seriesflow.operators.cleaning import JUDGED_CTE

LATE_AFTER_MICROS = 30 * 86_400_000_000  # 30 days


def load_reconciliation(loads: DataFrame, observations: DataFrame) -> DataFrame:
    """Per load: declared versus received rows (every delivered row counts)."""
    received = observations.groupBy("load_id").agg(F.count(F.lit(1)).alias("received_rows"))
    out = loads.join(received, "load_id", "left")
    received_rows = F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    difference = received_rows - F.col("declared_rows")
    return out.select(
        "load_id", "source", "status", "declared_rows",
        received_rows.alias("received_rows"),
        difference.alias("difference"),
        (difference != 0).alias("mismatch"),
    )


def late_arrival_report(complete_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog series: delivered rows, late rows (>= 30 days), max delay."""
    cat = catalog.select(F.col("series_code").alias("code"))
    rows = (complete_rows.filter(F.col("obs_ts").isNotNull())
            .withColumn("_norm", normalised_code(F.col("series_code"))))
    joined = rows.join(cat, rows["_norm"] == cat["code"], "inner")
    delay = F.unix_micros("loaded_at") - F.unix_micros("obs_ts")
    agg = joined.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(delay >= LATE_AFTER_MICROS, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(day_fraction(F.col("loaded_at"), F.col("obs_ts"))).alias("max_delay_days"),
    )
    return agg.select(
        F.col("code").alias("series_code"), "rows", "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_days")


def revision_report(accepted: DataFrame) -> DataFrame:
    """Series dates with at least two distinct accepted values."""
    agg = accepted.groupBy("code", "dt").agg(
        F.min(F.struct("loaded_at", "load_id", "num")).alias("first"),
        F.max(F.struct("loaded_at", "load_id", "num")).alias("final"),
        F.countDistinct("num").alias("versions"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.filter(F.col("versions") >= 2).select(
        F.col("code").alias("series_code"), "dt",
        F.col("first.num").alias("first_value"), F.col("final.num").alias("final_value"),
        "versions", "rows")


def load_change_impact(accepted: DataFrame) -> DataFrame:
    """Per complete load: series dates it created, revised or left unchanged.

    Each load first settles its own value for a (series, date) (latest
    loaded_at, then larger value).  Deliveries of one (series, date) are
    then ordered by (loaded_at, load_id), the order in which the clean table
    picks its winner: the first delivery creates the value, a later one
    revises it when its value differs from the previous delivery's and
    leaves it unchanged otherwise.  Loads without accepted daily rows do not
    appear.
    """
    per_load = (accepted.groupBy("code", "dt", "load_id")
                .agg(F.max(F.struct("loaded_at", "num")).alias("w"))
                .select("code", "dt", "load_id", F.col("w.loaded_at").alias("arrived"),
                        F.col("w.num").alias("value")))
    order = Window.partitionBy("code", "dt").orderBy("arrived", "load_id")
    prev = F.lag("value").over(order)
    kinds = per_load.select(
        "load_id",
        F.when(prev.isNull(), "created").when(F.col("value") != prev, "revised")
        .otherwise("unchanged").alias("kind"))
    return kinds.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("series_dates"),
        F.count(F.when(F.col("kind") == "created", 1)).alias("created"),
        F.count(F.when(F.col("kind") == "revised", 1)).alias("revised"),
        F.count(F.when(F.col("kind") == "unchanged", 1)).alias("unchanged"))


# Monday 1900-01-01, the origin of the weekday count below.
_MONDAY_ORIGIN = "1900-01-01"


def weekdays_before(d) -> F.Column:
    """Number of Monday-to-Friday dates in [1900-01-01, d)."""
    k = F.datediff(d, F.lit(_MONDAY_ORIGIN).cast("date"))
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(5))


def series_coverage(clean: DataFrame) -> DataFrame:
    """Per series: first/last date, count, missing weekday share, longest gap."""
    w = Window.partitionBy("series_code").orderBy("dt")
    gaps = clean.select("series_code", "dt",
                        F.datediff("dt", F.lag("dt").over(w)).alias("gap"))
    agg = gaps.groupBy("series_code").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("dates"), F.max("gap").alias("longest_gap_days"))
    weekdays = (weekdays_before(F.date_add("last_dt", 1))
                - weekdays_before(F.col("first_dt"))).cast("bigint")
    return agg.select(
        "series_code", "first_dt", "last_dt", "dates",
        weekdays.alias("weekdays"),
        (F.lit(1.0) - F.try_divide(F.col("dates"), weekdays)).alias("missing_share"),
        F.col("longest_gap_days").cast("int").alias("longest_gap_days"))


LOAD_RECONCILIATION_SQL = """
SELECT l.load_id, l.source, l.status, l.declared_rows,
       coalesce(r.n, 0) AS received_rows,
       coalesce(r.n, 0) - l.declared_rows AS difference,
       (coalesce(r.n, 0) - l.declared_rows) <> 0 AS mismatch
FROM loads l
LEFT JOIN (SELECT load_id, count(*) AS n FROM observations GROUP BY load_id) r
  ON r.load_id = l.load_id"""

LATE_ARRIVAL_REPORT_SQL = """
WITH rows AS (
  SELECT c.series_code,
         epoch_us(o.loaded_at) - epoch_us(o.obs_ts) AS delay_us
  FROM observations o
  JOIN series_catalog c ON c.series_code = upper(trim(o.series_code))
  WHERE o.obs_ts IS NOT NULL
    AND o.load_id IN (SELECT load_id FROM loads WHERE status = 'complete')
)
SELECT series_code, count(*) AS rows,
       sum(CASE WHEN delay_us >= 2592000000000 THEN 1 ELSE 0 END) AS late_rows,
       sum(CASE WHEN delay_us >= 2592000000000 THEN 1 ELSE 0 END) / count(*) AS late_share,
       max(delay_us) / 86400000000.0 AS max_delay_days
FROM rows GROUP BY series_code"""

REVISION_REPORT_SQL = "WITH" + JUDGED_CTE + """
SELECT code AS series_code, dt,
       arg_min(num, (loaded_at, load_id, num)) AS first_value,
       arg_max(num, (loaded_at, load_id, num)) AS final_value,
       count(DISTINCT num) AS versions, count(*) AS rows
FROM accepted GROUP BY code, dt HAVING count(DISTINCT num) >= 2"""

LOAD_CHANGE_IMPACT_SQL = "WITH" + JUDGED_CTE + """,
per_load AS (
  SELECT code, dt, load_id, max(loaded_at) AS arrived,
         arg_max(num, (loaded_at, num)) AS value
  FROM accepted GROUP BY code, dt, load_id
),
seq AS (
  SELECT load_id, value,
         row_number() OVER (PARTITION BY code, dt ORDER BY arrived, load_id) AS k,
         lag(value) OVER (PARTITION BY code, dt ORDER BY arrived, load_id) AS prev
  FROM per_load
)
SELECT load_id, count(*) AS series_dates,
       count(*) FILTER (WHERE k = 1) AS created,
       count(*) FILTER (WHERE k > 1 AND value <> prev) AS revised,
       count(*) FILTER (WHERE k > 1 AND value = prev) AS unchanged
FROM seq GROUP BY load_id"""

SERIES_COVERAGE_SQL = "WITH" + JUDGED_CTE + """,
gaps AS (
  SELECT series_code, dt,
         dt - lag(dt) OVER (PARTITION BY series_code ORDER BY dt) AS gap
  FROM clean
),
agg AS (
  SELECT series_code, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS dates,
         max(gap) AS longest_gap_days
  FROM gaps GROUP BY series_code
),
wd AS (
  SELECT *,
    (floor((last_dt + 1 - DATE '1900-01-01') / 7) * 5
       + least((last_dt + 1 - DATE '1900-01-01') % 7, 5))
  - (floor((first_dt - DATE '1900-01-01') / 7) * 5
       + least((first_dt - DATE '1900-01-01') % 7, 5)) AS weekdays
  FROM agg
)
SELECT series_code, first_dt, last_dt, dates, CAST(weekdays AS BIGINT) AS weekdays,
       1 - dates / weekdays AS missing_share, CAST(longest_gap_days AS INTEGER) AS longest_gap_days
FROM wd"""
