"""The date-aligned panel of the ten studied series.

obs_scan picks the clean values of the catalog's panel series (those with a
panel column name); panel_outer aligns them on the union of their dates with
one pivot (a single shuffle on dt with partial aggregation); panel_complete
keeps the dates on which every series has a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.config import PANEL_COLUMNS
from seriesflow.operators.cleaning import JUDGED_CTE


def obs_scan(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean values of the panel series, named by their panel column."""
    panel_cat = (catalog.filter(F.col("column_name").isNotNull())
                 .select("series_code", "column_name"))
    return (clean.join(F.broadcast(panel_cat), "series_code", "inner")
            .select("column_name", "dt", "value"))


def panel_outer(scan: DataFrame, columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """One row per date seen in any panel series, one column per series."""
    wide = scan.groupBy("dt").pivot("column_name", columns).agg(F.max("value"))
    return wide.select("dt", *[F.col(c).cast("double").alias(c) for c in columns])


def panel_complete(outer: DataFrame, columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """Dates on which every panel series has a value."""
    return outer.na.drop("any", subset=columns)


def panel_losses(outer: DataFrame, columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """Per column: dates with a value, dates without one, and dates on which it alone has none.

    Filling in the last kind would bring those dates back into the complete panel.
    """
    missing = sum(F.col(c).isNull().cast("int") for c in columns)
    counts = [F.struct(
        F.lit(c).alias("column_name"), F.count(c).alias("dates"), F.count_if(F.col(c).isNull()).alias("missing_dates"),
        F.count_if(F.col(c).isNull() & (missing == 1)).alias("sole_missing_dates")) for c in columns]
    return outer.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def cross_rate(panel: DataFrame) -> DataFrame:
    """Euro-yen from euro-dollar and dollar-yen: EURJPY = EURUSD * USDJPY."""
    return panel.select("dt", "fx_eurusd", "fx_usdjpy",
                        (F.col("fx_eurusd") * F.col("fx_usdjpy")).alias("fx_eurjpy"))


def usdjpy_level(panel: DataFrame) -> DataFrame:
    """The dollar-yen level on every complete panel date."""
    return panel.select("dt", "fx_usdjpy")


# Reference SQL.  PANEL_CTE extends JUDGED_CTE with `scan`, `outer_panel`
# and `panel` (the complete panel).
PANEL_CTE = JUDGED_CTE + """,
scan AS (
  SELECT c.column_name, k.dt, k.value
  FROM clean k JOIN series_catalog c ON c.series_code = k.series_code
  WHERE c.column_name IS NOT NULL
),
outer_panel AS (
  SELECT dt, """ + ",\n    ".join(
    f"max(value) FILTER (WHERE column_name = '{c}') AS {c}" for c in PANEL_COLUMNS) + """
  FROM scan GROUP BY dt
),
panel AS (
  SELECT * FROM outer_panel WHERE """ + " AND ".join(
    f"{c} IS NOT NULL" for c in PANEL_COLUMNS) + """
)"""

OBS_SCAN_SQL = "WITH" + PANEL_CTE + "\nSELECT column_name, dt, value FROM scan"
PANEL_OUTER_SQL = "WITH" + PANEL_CTE + "\nSELECT * FROM outer_panel"
PANEL_COMPLETE_SQL = "WITH" + PANEL_CTE + "\nSELECT * FROM panel"
CROSS_RATE_SQL = "WITH" + PANEL_CTE + """
SELECT dt, fx_eurusd, fx_usdjpy, fx_eurusd * fx_usdjpy AS fx_eurjpy FROM panel"""
USDJPY_LEVEL_SQL = "WITH" + PANEL_CTE + "\nSELECT dt, fx_usdjpy FROM panel"
PANEL_LOSSES_SQL = "WITH" + PANEL_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS dates, count(*) - count({c}) AS missing_dates, "
    f"count(*) FILTER (WHERE {c} IS NULL AND {' AND '.join(f'{o} IS NOT NULL' for o in PANEL_COLUMNS if o != c)}) "
    "AS sole_missing_dates FROM outer_panel" for c in PANEL_COLUMNS)
