"""Every value a series date has had, and when it was the current one.

A delivered row is known once it has arrived and its load has finished.  At
any moment the current value of a series date is the one that cleaning would pick
among the rows known by then.  The history holds one row per unbroken period with
one value, so a study can be run with what was known at any time.

Scale: rows are first reduced to one winner per series date and moment, with
partial aggregation, so repeats of a hot key stay on the map side.  The running
winner then orders at most one row per load and series date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.operators.cleaning import JUDGED_CTE

HISTORY_COLUMNS = ["series_code", "dt", "version", "value", "known_from", "known_to"]


def observation_history(accepted: DataFrame, loads: DataFrame) -> DataFrame:
    """HISTORY_COLUMNS from accepted rows (code, dt, loaded_at, load_id, num) and the loads log.

    Versions of a series date are numbered from 1 and follow each other without a
    gap; known_to is NULL for the last.  Rows that arrive later but lose to the
    current value, and repeats, make no version.
    """
    finished = loads.select("load_id", "finished_at")
    known_at = F.greatest("loaded_at", "finished_at")  # ignores a missing time
    moments = accepted.join(finished, "load_id").groupBy("code", "dt", known_at.alias("known_from")).agg(
        F.max(F.struct("loaded_at", "load_id", "num")).alias("arrived"))
    w = Window.partitionBy("code", "dt").orderBy("known_from")
    current = moments.select("code", "dt", "known_from", F.max("arrived").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))["num"].alias("value"))
    before = F.lag("value").over(w)
    changes = current.withColumn("before", before).where("before IS NULL OR before <> value")
    return changes.select(
        F.col("code").alias("series_code"), "dt", F.row_number().over(w).alias("version"), "value",
        "known_from", F.lead("known_from").over(w).alias("known_to"))


def values_known_at(history: DataFrame, moment: _dt.datetime) -> DataFrame:
    """(series_code, dt, value) as they stood at `moment`."""
    known = (F.col("known_from") <= F.lit(moment)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(moment)))
    return history.where(known).select("series_code", "dt", "value")


OBSERVATION_HISTORY_SQL = "WITH" + JUDGED_CTE + """,
known AS (
  SELECT a.code, a.dt, a.loaded_at, a.load_id, a.num,
         greatest(a.loaded_at, coalesce(l.finished_at, a.loaded_at)) AS known_from
  FROM accepted a JOIN loads l ON l.load_id = a.load_id
),
moments AS (SELECT DISTINCT code, dt, known_from FROM known),
standing AS (
  SELECT m.code, m.dt, m.known_from,
         (SELECT k.num FROM known k
          WHERE k.code = m.code AND k.dt = m.dt AND k.known_from <= m.known_from
          ORDER BY k.loaded_at DESC, k.load_id DESC, k.num DESC LIMIT 1) AS value
  FROM moments m
),
changed AS (
  SELECT * FROM (
    SELECT *, lag(value) OVER (PARTITION BY code, dt ORDER BY known_from) AS before FROM standing)
  WHERE before IS NULL OR before <> value
)
SELECT code AS series_code, dt,
       CAST(row_number() OVER (PARTITION BY code, dt ORDER BY known_from) AS INTEGER) AS version, value,
       timezone('UTC', known_from) AS known_from,
       timezone('UTC', lead(known_from) OVER (PARTITION BY code, dt ORDER BY known_from)) AS known_to
FROM changed"""
