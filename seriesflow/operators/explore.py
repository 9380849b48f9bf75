"""Exploratory data products of the scaled train frame.

Histogram bins are assigned by arithmetic (one pass, partial aggregation)
and the 100 bins come from a generated sequence, so empty bins appear
without any join against a row grid.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.config import PAIRS, TARGET_RETURN
from seriesflow.operators.features import FEATURES_CTE

N_BINS = 100
CURVE_POINTS = 1000
CURVE_SCALE = 400.0  # height of the density curve drawn over the histogram


def bin_expressions(v, lo, width, n_bins: int = N_BINS):
    """Bin index k with lo + k*width <= v < lo + (k+1)*width; max -> last bin.

    floor((v - lo) / width) is corrected by one where rounding puts a value
    on the wrong side of its computed bin edge.
    """
    k = F.floor((v - lo) / width)
    k = F.when(v < lo + k * width, k - 1).when(v >= lo + (k + 1) * width, k + 1).otherwise(k)
    return F.least(F.greatest(k, F.lit(0)), F.lit(n_bins - 1)).cast("int")


def histogram_range(values: DataFrame, value_col: str, keys: list[str] | None = None) -> DataFrame:
    """(keys, lo, width, n): range of non-NULL values, widened when constant."""
    keys = keys or []
    agg = values.filter(F.col(value_col).isNotNull()).groupBy(*keys).agg(
        F.min(value_col).alias("vmin"), F.max(value_col).alias("vmax"),
        F.count(F.lit(1)).alias("n"))
    same = F.col("vmin") == F.col("vmax")
    lo = F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin"))
    hi = F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax"))
    return agg.select(*keys, lo.alias("lo"), ((hi - lo) / N_BINS).alias("width"), "n")


def histogram(values: DataFrame, value_col: str, keys: list[str] | None = None) -> DataFrame:
    """(keys, bin, lower, upper, count) for bins 0..99, empty bins included.

    With keys, each key's range is joined in on the keys (one row per key);
    without keys the single range row enters the plan as literals.
    """
    keys = keys or []
    rng = histogram_range(values, value_col, keys)
    present = values.filter(F.col(value_col).isNotNull())
    if keys:
        binned = present.join(rng.select(*keys, "lo", "width"), keys, "inner")
        lo, width = F.col("lo"), F.col("width")
        grid = rng.select(*keys, "lo", "width",
                          F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))).alias("bin"))
    else:
        r = rng.first()
        if r is None:
            return values.sparkSession.createDataFrame(
                [], "bin int, lower double, upper double, count bigint")
        lo, width = F.lit(r["lo"]), F.lit(r["width"])
        binned = present
        grid = rng.select(F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))).alias("bin"))
    counts = (binned.select(*keys, bin_expressions(F.col(value_col), lo, width).alias("bin"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys, "bin",
        (lo + F.col("bin") * width).alias("lower"),
        (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def normal_reference_curve(anchor: DataFrame) -> DataFrame:
    """1,000 points of 400 * standard normal density on [-5, 5].

    `anchor` is the one-row range of the histogram the curve is drawn over;
    the curve's values do not depend on it.
    """
    i = F.explode(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1))).alias("i")
    pts = anchor.limit(1).select(i)
    x = F.lit(-5.0) + F.lit(10.0) * F.col("i") / F.lit(CURVE_POINTS - 1)
    density = F.lit(CURVE_SCALE) * F.exp(-x * x / 2) / F.lit(math.sqrt(2 * math.pi))
    return pts.select(F.col("i").cast("int").alias("i"), x.alias("x"), density.alias("density"))


def pair_scatter(train: DataFrame) -> DataFrame:
    """(pair, dt, x, y) of the studied column pairs."""
    parts = [train.select(F.lit(name).alias("pair"), "dt", F.col(x).alias("x"), F.col(y).alias("y"))
             for name, (x, y) in PAIRS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pearson(x: str, y: str):
    """Pearson correlation, NULL when either side is constant."""
    constant = (F.stddev_pop(x) == 0) | (F.stddev_pop(y) == 0)
    return F.when(~constant, F.corr(x, y))


def pair_correlation(train: DataFrame) -> DataFrame:
    """(pair, n, corr) over the train rows."""
    aggs = []
    for name, (x, y) in PAIRS.items():
        aggs += [pearson(x, y).alias(f"c__{name}")]
    one = train.agg(F.count(F.lit(1)).alias("n"), *aggs)
    stack = ", ".join(f"'{name}', n, `c__{name}`" for name in PAIRS)
    return one.selectExpr(f"stack({len(PAIRS)}, {stack}) AS (pair, n, corr)")


def return_count(train: DataFrame, column: str = TARGET_RETURN) -> DataFrame:
    """One row: number of non-NULL values of `column`."""
    return train.agg(F.count(column).alias("n"))


# Reference SQL over the scaled train frame of the study.

_HIST_BIN = """greatest(least(CASE WHEN v < lo + k0 * width THEN k0 - 1
                           WHEN v >= lo + (k0 + 1) * width THEN k0 + 1
                           ELSE k0 END, 99), 0)"""

RETURN_HISTOGRAM_SQL = "WITH" + FEATURES_CTE + """,
vals AS (SELECT return_usdjpy AS v FROM scaled_train_wide WHERE return_usdjpy IS NOT NULL),
rng AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals
),
rw AS (SELECT lo, (hi - lo) / 100 AS width FROM rng),
binned AS (
  SELECT """ + _HIST_BIN + """ AS bin
  FROM (SELECT v, lo, width, floor((v - lo) / width) AS k0 FROM vals, rw)
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * width AS lower,
       lo + (g.bin + 1) * width AS upper, coalesce(c.n, 0) AS count
FROM rw, range(100) g(bin) LEFT JOIN counts c ON c.bin = g.bin"""

RETURN_COUNT_SQL = "WITH" + FEATURES_CTE + """
SELECT count(return_usdjpy) AS n FROM scaled_train_wide"""

NORMAL_REFERENCE_CURVE_SQL = """
SELECT CAST(i AS INTEGER) AS i, -5 + 10 * i / 999 AS x,
       400 * exp(-(-5 + 10 * i / 999) * (-5 + 10 * i / 999) / 2) / sqrt(2 * pi()) AS density
FROM range(1000) t(i)"""

RATE_SPREAD_SCATTER_SQL = "WITH" + FEATURES_CTE + """
SELECT dt, ir_usd_jpy, return_usdjpy FROM scaled_train_wide"""

PAIR_SCATTER_SQL = "WITH" + FEATURES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS pair, dt, {x} AS x, {y} AS y FROM scaled_train_wide"
    for name, (x, y) in PAIRS.items())

PAIR_CORRELATION_SQL = "WITH" + FEATURES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS pair, count(*) AS n, "
    f"CASE WHEN stddev_pop({x}) = 0 OR stddev_pop({y}) = 0 THEN NULL ELSE corr({x}, {y}) END AS corr "
    f"FROM scaled_train_wide"
    for name, (x, y) in PAIRS.items())

PREVIEW_SCALED_TRAIN_SQL = "WITH" + FEATURES_CTE + """
SELECT * FROM scaled_train_long
WHERE dt IN (SELECT dt FROM scaled_train_wide ORDER BY dt LIMIT 5)"""
