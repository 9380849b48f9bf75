"""Returns, lag grid, chronological split and train-only standardisation.

The prepared frame has one row per business date, so every ordered window
here runs over at most one row per date of the span (about 4,600 rows for
12.5 years) per panel key, whatever the volume of raw data behind it.  The
return and its lag grid share one window specification, so Spark plans one
sort for all 80 columns.  Passing `keys` partitions every window by those
columns, so the same functions run many panels at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.config import (
    BASE_COLUMNS, FEATURE_COLUMNS, LAGS, PANEL_COLUMNS, PRICE_COLUMNS,
    RATE_COLUMNS, RETURN_NAMES, SPREAD_COLUMN, TEST_FRACTION_DENOMINATOR,
)
from seriesflow.operators.panel import PANEL_CTE


def _window(keys: list[str], order: str = "dt") -> Window:
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def returns_frame(panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add log returns of the prices and differences of the rates."""
    keys = keys or []
    w = _window(keys)
    added = {}
    for c in PANEL_COLUMNS:
        if c in PRICE_COLUMNS:
            added[RETURN_NAMES[c]] = F.ln(c) - F.lag(F.ln(c)).over(w)
        elif c in RATE_COLUMNS:
            added[RETURN_NAMES[c]] = F.col(c) - F.lag(c).over(w)
    return panel.select(*keys, "dt", *PANEL_COLUMNS,
                        *[added[RETURN_NAMES[c]].alias(RETURN_NAMES[c])
                          for c in PANEL_COLUMNS])


def feature_frame(returns: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Levels, returns and their lags 1..3; rows with any NULL dropped."""
    keys = keys or []
    w = _window(keys)
    lags = [F.lag(c, k).over(w).alias(f"{c}_lag{k}") for c in BASE_COLUMNS for k in LAGS]
    wide = returns.select(*keys, "dt", *BASE_COLUMNS, *lags)
    return wide.na.drop("any", subset=FEATURE_COLUMNS)


def next_date_features(returns: DataFrame, columns: list[str]) -> DataFrame:
    """(as_of, <column>_lag1..3) of the date after the last one of `returns`, which has no row yet."""
    w = Window.orderBy("dt")
    lags = [F.lag(c, k - 1).over(w).alias(f"{c}_lag{k}") for c in columns for k in LAGS]
    return returns.select(F.col("dt").alias("as_of"), *lags).orderBy(F.desc("as_of")).limit(1)


def chrono_split(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys, dt, split): the latest ceil(n/5) dates are 'test', the rest 'train'."""
    keys = keys or []
    w = _window(keys)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    n = F.count(F.lit(1)).over(whole)
    n_test = F.floor((n + TEST_FRACTION_DENOMINATOR - 1) / TEST_FRACTION_DENOMINATOR)
    rn = F.row_number().over(w)
    split = F.when(rn > n - n_test, "test").otherwise("train")
    return features.select(*keys, "dt", split.alias("split"))


def with_split(features: DataFrame, split: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Features with their split column."""
    keys = keys or []
    return features.join(split, [*keys, "dt"], "inner")


def scaler_stats(train: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """(column, mean, std_pop) of each column over the given (train) rows."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m__{c}"), F.stddev_pop(c).alias(f"s__{c}")]
    one = train.agg(*aggs)
    stack = ", ".join(f"'{c}', `m__{c}`, `s__{c}`" for c in columns)
    return one.selectExpr(f"stack({len(columns)}, {stack}) AS (column, mean, std_pop)")


def scale_expressions(stats_rows: list, columns: list[str]) -> list:
    """(x - mean) / std_pop per column, x - mean where std_pop is 0.

    `stats_rows` are the collected rows of scaler_stats: one per column, a
    bounded table, so the statistics enter the plan as literals.
    """
    by_name = {r["column"]: (r["mean"], r["std_pop"]) for r in stats_rows}
    exprs = []
    for c in columns:
        mean, sd = by_name[c]
        centred = F.col(c) - F.lit(mean)
        if sd is None or sd == 0:
            exprs.append(centred.alias(c))
        else:
            exprs.append((centred / F.lit(sd)).alias(c))
    return exprs


def scale_frame(frame: DataFrame, stats_rows: list, columns: list[str] = FEATURE_COLUMNS,
                keys: list[str] | None = None, with_spread: bool = False) -> DataFrame:
    """Standardise `frame` with fitted statistics (optionally add the spread)."""
    keys = keys or []
    scaled = frame.select(*keys, "dt", *scale_expressions(stats_rows, columns))
    if with_spread:
        scaled = scaled.withColumn(
            SPREAD_COLUMN, F.col("return_ir_usd") - F.col("return_ir_jpy"))
    return scaled


# Reference SQL.  FEATURES_CTE extends PANEL_CTE with `returns_frame`,
# `features` (the prepared frame), `split`, `train`, `test` and `stats`
# (one row per column: column, mean, std_pop).
def _returns_select() -> str:
    parts = []
    for c in PANEL_COLUMNS:
        r = RETURN_NAMES[c]
        if c in PRICE_COLUMNS:
            parts.append(f"ln({c}) - lag(ln({c})) OVER (ORDER BY dt) AS {r}")
        else:
            parts.append(f"{c} - lag({c}) OVER (ORDER BY dt) AS {r}")
    return ",\n    ".join(parts)


def _lags_select() -> str:
    return ",\n    ".join(
        f"lag({c}, {k}) OVER (ORDER BY dt) AS {c}_lag{k}" for c in BASE_COLUMNS for k in LAGS)


FEATURES_CTE = PANEL_CTE + """,
returns_frame AS (
  SELECT dt, """ + ", ".join(PANEL_COLUMNS) + """,
    """ + _returns_select() + """
  FROM panel
),
lagged AS (
  SELECT dt, """ + ", ".join(BASE_COLUMNS) + """,
    """ + _lags_select() + """
  FROM returns_frame
),
features AS (
  SELECT * FROM lagged WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS) + """
),
numbered AS (
  SELECT dt, row_number() OVER (ORDER BY dt) AS rn, count(*) OVER () AS n FROM features
),
split AS (
  SELECT dt, CASE WHEN rn > n - (n + 4) // 5 THEN 'test' ELSE 'train' END AS split
  FROM numbered
),
features_long AS (
  UNPIVOT features ON """ + ", ".join(FEATURE_COLUMNS) + """ INTO NAME "column" VALUE value
),
stats AS (
  SELECT f."column", avg(f.value) AS mean, stddev_pop(f.value) AS std_pop
  FROM features_long f JOIN split s ON s.dt = f.dt
  WHERE s.split = 'train' GROUP BY f."column"
),
scaled_long AS (
  SELECT f.dt, s.split, f."column",
         CASE WHEN st.std_pop = 0 THEN f.value - st.mean
              ELSE (f.value - st.mean) / st.std_pop END AS value
  FROM features_long f JOIN split s ON s.dt = f.dt JOIN stats st ON st."column" = f."column"
),
scaled_train_long AS (
  SELECT dt, "column", value FROM scaled_long WHERE split = 'train'
  UNION ALL
  SELECT a.dt, 'ir_usd_jpy' AS "column", a.value - b.value AS value
  FROM scaled_long a JOIN scaled_long b ON a.dt = b.dt
  WHERE a.split = 'train' AND a."column" = 'return_ir_usd' AND b."column" = 'return_ir_jpy'
),
scaled_test_long AS (
  SELECT dt, "column", value FROM scaled_long WHERE split = 'test'
),
labels AS (
  SELECT dt, split, CAST(sign(value) AS DOUBLE) AS label
  FROM scaled_long WHERE "column" = 'return_usdjpy'
),
scaled_wide AS (
  SELECT l.dt, l.split, l.label, """ + ",\n    ".join(
    f"max(s.value) FILTER (WHERE s.\"column\" = '{c}') AS {c}" for c in FEATURE_COLUMNS) + """
  FROM labels l JOIN scaled_long s ON s.dt = l.dt
  GROUP BY l.dt, l.split, l.label
),
scaled_train_wide AS (
  SELECT *, return_ir_usd - return_ir_jpy AS ir_usd_jpy FROM scaled_wide WHERE split = 'train'
)"""

RETURNS_FRAME_SQL = "WITH" + FEATURES_CTE + "\nSELECT * FROM returns_frame"
FEATURE_FRAME_SQL = "WITH" + FEATURES_CTE + '\nSELECT dt, "column", value FROM features_long'
CHRONO_SPLIT_SQL = "WITH" + FEATURES_CTE + "\nSELECT dt, split FROM split"
SCALER_STATS_SQL = "WITH" + FEATURES_CTE + '\nSELECT "column", mean, std_pop FROM stats'
SCALED_TRAIN_SQL = "WITH" + FEATURES_CTE + "\nSELECT * FROM scaled_train_long"
SCALED_TEST_SQL = "WITH" + FEATURES_CTE + "\nSELECT * FROM scaled_test_long"
DIRECTION_LABEL_SQL = "WITH" + FEATURES_CTE + "\nSELECT dt, split, label FROM labels"
