"""Validation, quarantine and deduplication of raw observations.

Only rows of loads with status 'complete' are used.  Each row's code is
trimmed and upper-cased and must name a catalog series; its date is the UTC
date of obs_ts and must lie in the study span; its value text (blanks and
thousands commas removed) must be a decimal number or a missing marker, and
prices must be above 0.  Rows that break a rule are quarantined with the
first failing reason; missing values are dropped silently.  Among accepted
rows of one (series, date) the latest arrival wins (loaded_at, then load_id,
then value).

Scale: the complete-load filter is a semi join against the loads log and the
catalog lookup a join, which Spark broadcasts while those tables are small;
the winner is a max over a struct, for which Spark sorts.  Few rows of one map
task share a series and date, so rows are dealt by both first and sorted once, in
parts that shrink with the number of partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.config import SPAN_END, SPAN_START
from seriesflow.functions.values import (
    in_utc_dates, is_missing_value, normalised_code, parsed_value, utc_date,
)
from seriesflow.operators.common import dealt_to_sort

RAW_COLUMNS = ["series_code", "obs_ts", "value", "load_id", "loaded_at"]
CLEAN_COLUMNS = ["series_code", "dt", "value", "load_id", "loaded_at"]


def complete_load_rows(observations: DataFrame, loads: DataFrame) -> DataFrame:
    """Observation rows delivered by loads whose status is 'complete'."""
    complete = loads.filter(F.col("status") == "complete").select("load_id")
    return observations.join(complete, "load_id", "left_semi")


def judge_rows(rows: DataFrame, catalog: DataFrame,
               span_start: _dt.date = SPAN_START,
               span_end: _dt.date = SPAN_END) -> DataFrame:
    """Attach catalog attributes, parsed value and the first failing reason.

    Output columns: the raw columns, `code` (catalog spelling, NULL when
    unknown), `kind`, `frequency`, `transform`, `dt`, `num` (parsed value),
    `missing` (value is a missing marker) and `reason` (NULL when accepted).
    """
    cat = catalog.select(
        F.col("series_code").alias("code"), "kind", "frequency", "transform")
    # Values are read below the join: above it, Spark would read them again for each condition on them.
    keyed = rows.withColumns({
        "_norm": normalised_code(F.col("series_code")), "dt": utc_date(F.col("obs_ts")),
        "missing": is_missing_value(F.col("value")), "num": parsed_value(F.col("value"))})
    judged = keyed.join(cat, keyed["_norm"] == cat["code"], "left").drop("_norm")
    reason = (
        F.when(F.col("code").isNull(), "unknown_series")
        .when(F.col("obs_ts").isNull(), "missing_time")
        .when((F.col("dt") < F.lit(span_start)) | (F.col("dt") > F.lit(span_end)),
              "out_of_span")
        .when(~F.col("missing") & F.col("num").isNull(), "bad_value")
        .when(~F.col("missing") & (F.col("kind") == "price") & (F.col("num") <= 0),
              "bad_value")
    )
    return judged.withColumn("reason", reason)


def accepted_rows(judged: DataFrame, frequency: str | None = "daily") -> DataFrame:
    """Rows that pass validation and carry a value (of one frequency)."""
    ok = judged.filter(F.col("reason").isNull() & ~F.col("missing"))
    if frequency is not None:
        ok = ok.filter(F.col("frequency") == frequency)
    return ok


def quarantine(judged: DataFrame) -> DataFrame:
    """Rejected rows exactly as received, with their reason; repeats kept."""
    return judged.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def latest_per_key(accepted: DataFrame, keys: list[str] | None = None, rows: int = 0) -> DataFrame:
    """One row per (code, dt): the latest arrival by loaded_at, load_id, value.

    With the number of raw `rows`, no task sorts more than fits in memory, however large the table is.
    """
    keys = keys or ["code", "dt"]
    winner = F.max(F.struct("loaded_at", "load_id", "num")).alias("w")
    dealt = dealt_to_sort(accepted.select(*keys, "loaded_at", "load_id", "num"), keys, rows)
    return (dealt.groupBy(*keys).agg(winner)
            .select(F.col("code").alias("series_code"), "dt",
                    F.col("w.num").alias("value"), F.col("w.load_id").alias("load_id"),
                    F.col("w.loaded_at").alias("loaded_at")))


def clean_observations(observations: DataFrame, loads: DataFrame, catalog: DataFrame,
                       span_start: _dt.date = SPAN_START,
                       span_end: _dt.date = SPAN_END) -> DataFrame:
    """Clean daily observations: one value per series and business date."""
    rows = complete_load_rows(observations, loads).filter(in_utc_dates(F.col("obs_ts"), span_start, span_end))
    return latest_per_key(accepted_rows(judge_rows(rows, catalog, span_start, span_end)))


def observation_quarantine(observations: DataFrame, loads: DataFrame,
                           catalog: DataFrame, span_start: _dt.date = SPAN_START,
                           span_end: _dt.date = SPAN_END) -> DataFrame:
    """Every rejected raw row of a complete load (any frequency) with reason."""
    judged = judge_rows(complete_load_rows(observations, loads), catalog,
                        span_start, span_end)
    return quarantine(judged)


# Reference SQL (DuckDB, tables registered as views under their names).
# JUDGED_CTE ends in a relation `judged` with the same columns as judge_rows.
JUDGED_CTE = r"""
complete_rows AS (
  SELECT o.* FROM observations o
  WHERE o.load_id IN (SELECT load_id FROM loads WHERE status = 'complete')
),
joined AS (
  SELECT r.series_code, r.obs_ts, r.value, r.load_id, r.loaded_at,
         c.series_code AS code, c.kind, c.frequency, c.transform,
         CAST(timezone('UTC', r.obs_ts) AS DATE) AS dt,
         replace(trim(r.value), ',', '') AS vtext
  FROM complete_rows r
  LEFT JOIN series_catalog c ON c.series_code = upper(trim(r.series_code))
),
typed AS (
  SELECT *,
         (value IS NULL OR lower(vtext) IN ('.', '', 'nan', 'n/a')) AS missing,
         CASE WHEN regexp_full_match(vtext, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(vtext AS DOUBLE) END AS num
  FROM joined
),
judged AS (
  SELECT *,
    CASE WHEN code IS NULL THEN 'unknown_series'
         WHEN obs_ts IS NULL THEN 'missing_time'
         WHEN dt < DATE '2009-01-01' OR dt > DATE '2021-06-20' THEN 'out_of_span'
         WHEN NOT missing AND num IS NULL THEN 'bad_value'
         WHEN NOT missing AND kind = 'price' AND num <= 0 THEN 'bad_value'
    END AS reason
  FROM typed
),
accepted AS (
  SELECT * FROM judged WHERE reason IS NULL AND NOT missing AND frequency = 'daily'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code, dt
                               ORDER BY loaded_at DESC, load_id DESC, num DESC) AS rn
  FROM accepted
),
clean AS (
  SELECT code AS series_code, dt, num AS value, load_id,
         timezone('UTC', loaded_at) AS loaded_at
  FROM ranked WHERE rn = 1
)"""

CLEAN_OBSERVATIONS_SQL = "WITH" + JUDGED_CTE + "\nSELECT * FROM clean"

OBSERVATION_QUARANTINE_SQL = "WITH" + JUDGED_CTE + """
SELECT series_code, timezone('UTC', obs_ts) AS obs_ts, value, load_id,
       timezone('UTC', loaded_at) AS loaded_at, reason
FROM judged WHERE reason IS NOT NULL"""
