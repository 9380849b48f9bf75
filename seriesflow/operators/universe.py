"""Per-series jobs over every clean daily series.

All windows are partitioned by series_code: the clean table holds at most
one row per (series, business date) and dates lie in the study span, so a
window partition is bounded by the number of days in the span however many
series or raw rows there are; a series holding a large share of raw rows
cannot exceed it.  Per-series statistics and least-squares fits are grouped
aggregations (partial aggregation on the map side); the 3x3 normal
equations are solved by Cramer's rule as Column arithmetic, so no Python
runs in the tasks.  Lookups against the panel series and the settings list
are bounded by the number of panel series and settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.linalg import SqlExpr, centred_system, cramer3
from seriesflow.operators.backtest import sma_curves_sql
from seriesflow.operators.cleaning import JUDGED_CTE
from seriesflow.operators.explore import histogram
from seriesflow.operators.topk import top_k

RET_COLUMNS = ["ret", "ret_lag1", "ret_lag2", "ret_lag3"]
LAG_FEATURES = ["ret_lag1", "ret_lag2", "ret_lag3"]
QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000
MIN_COMMON_PANEL = 60
MIN_COMMON_PAIR = 250
# Determinants below this share of the diagonal product count as singular.
SINGULAR_RATIO = 1e-12


def _series_window() -> Window:
    return Window.partitionBy("series_code").orderBy("dt")


def universe_returns(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """(series_code, dt, prev_dt, value, prev_value, ret) for every later date."""
    cat = catalog.select("series_code", "transform")
    w = _series_window()
    rows = clean.join(cat, "series_code", "inner").select(
        "series_code", "dt", "value", "transform",
        F.lag("dt").over(w).alias("prev_dt"), F.lag("value").over(w).alias("prev_value"))
    ret = F.when(F.col("transform") == "log_diff",
                 F.ln("value") - F.ln("prev_value")).otherwise(F.col("value") - F.col("prev_value"))
    return rows.filter(F.col("prev_dt").isNotNull()).select(
        "series_code", "dt", "prev_dt", "value", "prev_value", ret.alias("ret"))


def return_summary(returns: DataFrame) -> DataFrame:
    """Per series: n, mean, population deviation, extremes and date range."""
    return returns.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean"),
        F.stddev_pop("ret").alias("std_pop"), F.min("ret").alias("min"),
        F.max("ret").alias("max"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))


def lag_features(returns: DataFrame) -> DataFrame:
    """Returns with the previous three returns of the series; rows lacking one dropped."""
    w = _series_window()
    lags = [F.lag("ret", k).over(w).alias(f"ret_lag{k}") for k in (1, 2, 3)]
    out = returns.select("series_code", "dt", "value", "prev_value", "ret", *lags)
    return out.na.drop("any", subset=LAG_FEATURES)


def with_split(lagged: DataFrame) -> DataFrame:
    """Adds split: the latest ceil(n/5) rows of each series are 'test'."""
    w = _series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy("series_code"))
    n_test = F.floor((n + 4) / 5)
    split = F.when(F.row_number().over(w) > n - n_test, "test").otherwise("train")
    return lagged.withColumn("split", split)


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Per series: rows, train rows, test rows and first test date."""
    return split_rows.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("split") == "train").cast("long")).alias("train_rows"),
        F.sum((F.col("split") == "test").cast("long")).alias("test_rows"),
        F.min(F.when(F.col("split") == "test", F.col("dt"))).alias("first_test_dt"))


def scaler_stats_wide(split_rows: DataFrame) -> DataFrame:
    """Per series: mean and population deviation of ret and its lags (train)."""
    aggs = []
    for c in RET_COLUMNS:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"std_{c}")]
    return split_rows.filter(F.col("split") == "train").groupBy("series_code").agg(*aggs)


def scaler_stats_long(wide: DataFrame) -> DataFrame:
    """(series_code, column, mean, std_pop) rows of the wide statistics."""
    stack = ", ".join(f"'{c}', mean_{c}, std_{c}" for c in RET_COLUMNS)
    return wide.selectExpr("series_code", f"stack({len(RET_COLUMNS)}, {stack}) AS (column, mean, std_pop)")


def scaled_rows(split_rows: DataFrame, stats_wide: DataFrame) -> DataFrame:
    """Rows scaled with their series' train statistics, plus the label."""
    joined = split_rows.join(stats_wide, "series_code", "inner")
    scaled = []
    for c in RET_COLUMNS:
        centred = F.col(c) - F.col(f"mean_{c}")
        scaled.append(F.when(F.col(f"std_{c}") == 0, centred)
                      .otherwise(centred / F.col(f"std_{c}")).alias(f"s_{c}"))
    out = joined.select("series_code", "dt", "split", "value", "prev_value", *scaled)
    return out.withColumn("label", F.signum("s_ret"))


def direction_fits(scaled: DataFrame) -> DataFrame:
    """Per series with train rows: intercept and w1..w3 of label on scaled lags.

    NULL weights when the centred normal equations are singular.
    """
    x = [F.col(f"s_{c}") for c in LAG_FEATURES]
    y = F.col("label")
    train = scaled.filter(F.col("split") == "train")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    for i in range(3):
        aggs += [F.sum(x[i]).alias(f"s{i}"), F.sum(x[i] * y).alias(f"s{i}y")]
        for j in range(i, 3):
            aggs.append(F.sum(x[i] * x[j]).alias(f"s{i}{j}"))
    sums = train.groupBy("series_code").agg(*aggs)
    s = {"y": F.col("sy")}
    for i in range(3):
        s[i] = F.col(f"s{i}")
        s[(i, "y")] = F.col(f"s{i}y")
        for j in range(i, 3):
            s[(i, j)] = F.col(f"s{i}{j}")
    n = F.col("n").cast("double")
    a, r = centred_system(s, n)
    det, nums = cramer3(a, r)
    scale = F.abs(a[0][0] * a[1][1] * a[2][2])
    ok = F.abs(det) > F.lit(SINGULAR_RATIO) * scale
    ws = [F.when(ok, nums[i] / det) for i in range(3)]
    b = (F.col("sy") - ws[0] * F.col("s0") - ws[1] * F.col("s1") - ws[2] * F.col("s2")) / n
    return sums.select("series_code", b.alias("intercept"),
                       ws[0].alias("w1"), ws[1].alias("w2"), ws[2].alias("w3"))


def direction_predictions(scaled: DataFrame, fits: DataFrame) -> DataFrame:
    """Rows of series with weights: prediction = sign(b + w.x)."""
    j = scaled.join(fits.filter(F.col("w1").isNotNull()), "series_code", "inner")
    score = (F.col("intercept") + F.col("w1") * F.col("s_ret_lag1")
             + F.col("w2") * F.col("s_ret_lag2") + F.col("w3") * F.col("s_ret_lag3"))
    return j.withColumn("prediction", F.signum(score))


def direction_scores(fits: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per fitted series: weights, train and test accuracy."""
    hit = (F.col("prediction") == F.col("label")).cast("double")
    acc = predictions.groupBy("series_code").agg(
        F.avg(F.when(F.col("split") == "train", hit)).alias("training"),
        F.avg(F.when(F.col("split") == "test", hit)).alias("test"))
    return fits.join(acc, "series_code", "left").select(
        "series_code", "intercept", "w1", "w2", "w3", "training", "test")


def ols_pnl(predictions: DataFrame) -> DataFrame:
    """Per fitted series: test rows, sum of moves, sum of prediction * move."""
    test = predictions.filter(F.col("split") == "test")
    dx = F.col("value") - F.col("prev_value")
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return test.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum(dx).alias("final_base"),
        F.sum(F.col("prediction") * dx).alias("final_pl"), F.avg(hit).alias("test"))


def return_histograms(returns: DataFrame) -> DataFrame:
    """100-bin histogram of every series' returns."""
    return histogram(returns.select("series_code", "ret"), "ret", ["series_code"])


def return_quantiles(returns: DataFrame, quantiles=QUANTILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of each series' returns (mergeable sketches)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = returns.groupBy("series_code").agg(
        F.percentile_approx("ret", qs, accuracy).alias("values"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))
    return agg.select("series_code", F.explode(pairs).alias("p")).select(
        "series_code", F.col("p.q").alias("q"), F.col("p.value").alias("value"))


def daily_active_series(clean: DataFrame) -> DataFrame:
    """Per date: number of series with a clean value.

    (series_code, dt) is the key of the clean table, so a row count per date
    is the exact distinct count, computed with partial aggregation.
    """
    return clean.groupBy("dt").agg(F.count(F.lit(1)).alias("active_series"))


def panel_correlations(returns: DataFrame, panel_series: list[tuple[str, str]]) -> DataFrame:
    """Correlation of each series' returns with each panel series' returns.

    `panel_series` lists (series_code, column_name) of the panel (a bounded
    list).  The panel returns are joined in by date; a pair with fewer than
    60 shared dates, or constant on them, has NULL corr.
    """
    codes = [c for c, _ in panel_series]
    names = F.create_map(*[x for c, n in panel_series for x in (F.lit(c), F.lit(n))])
    panel = returns.filter(F.col("series_code").isin(codes)).select(
        F.col("series_code").alias("p_code"), "dt", F.col("ret").alias("p_ret"))
    joined = returns.select("series_code", "dt", "ret").join(
        F.broadcast(panel), "dt", "inner").filter(F.col("series_code") != F.col("p_code"))
    agg = joined.groupBy("series_code", "p_code").agg(
        F.count(F.lit(1)).alias("common"), F.corr("ret", "p_ret").alias("c"),
        F.stddev_pop("ret").alias("sx"), F.stddev_pop("p_ret").alias("sy"))
    grid = (returns.select("series_code").distinct()
            .withColumn("p_code", F.explode(F.array(*[F.lit(c) for c in codes])))
            .filter(F.col("series_code") != F.col("p_code")))
    out = grid.join(agg, ["series_code", "p_code"], "left")
    common = F.coalesce(F.col("common"), F.lit(0)).cast("bigint")
    corr = F.when((common >= MIN_COMMON_PANEL) & (F.col("sx") > 0) & (F.col("sy") > 0), F.col("c"))
    return out.select("series_code", names[F.col("p_code")].alias("panel_column"),
                      common.alias("common"), corr.alias("corr"))


def sma_top(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per setting, the k series with the best final crossover P&L."""
    rows = summary.filter(F.col("rows") > 0).select("config_id", "series_code", "final_sma_pl")
    ranked = top_k(rows, ["config_id"], [F.desc("final_sma_pl"), F.asc("series_code")], k,
                   salt_col="series_code")
    return ranked.select("config_id", "rank", "series_code", "final_sma_pl")


# Reference SQL.  UNIVERSE_CTE extends the cleaning CTE with `uret` (returns),
# `usplit` (lag features with split), `ustats`, `uscaled` and `ufit`.
def _direction_fit_sql() -> str:
    sums = {"y": SqlExpr("sy")}
    for i in range(3):
        sums[i] = SqlExpr(f"s{i}")
        sums[(i, "y")] = SqlExpr(f"s{i}y")
        for j in range(i, 3):
            sums[(i, j)] = SqlExpr(f"s{i}{j}")
    a, r = centred_system(sums, SqlExpr("n"))
    det, nums = cramer3(a, r)
    scale = f"abs({a[0][0] * a[1][1] * a[2][2]})"
    ok = f"abs({det}) > {SINGULAR_RATIO!r} * {scale}"
    ws = [f"CASE WHEN {ok} THEN {nums[i]} / {det} END" for i in range(3)]
    x = ["s_ret_lag1", "s_ret_lag2", "s_ret_lag3"]
    aggs = ["CAST(count(*) AS DOUBLE) AS n", "sum(label) AS sy"]
    for i in range(3):
        aggs += [f"sum({x[i]}) AS s{i}", f"sum({x[i]} * label) AS s{i}y"]
        for j in range(i, 3):
            aggs.append(f"sum({x[i]} * {x[j]}) AS s{i}{j}")
    return f"""ufit_sums AS (
  SELECT series_code, {', '.join(aggs)} FROM uscaled WHERE split = 'train' GROUP BY series_code
),
ufit_w AS (
  SELECT series_code, n, sy, s0, s1, s2, {ws[0]} AS w1, {ws[1]} AS w2, {ws[2]} AS w3 FROM ufit_sums
),
ufit AS (
  SELECT series_code, (sy - w1 * s0 - w2 * s1 - w3 * s2) / n AS intercept, w1, w2, w3 FROM ufit_w
)"""


def _scaled(c: str) -> str:
    return (f"CASE WHEN s.std_{c} = 0 THEN u.{c} - s.mean_{c} "
            f"ELSE (u.{c} - s.mean_{c}) / s.std_{c} END AS s_{c}")


UNIVERSE_CTE = JUDGED_CTE + """,
uret_base AS (
  SELECT k.series_code, k.dt, k.value, c.transform,
         lag(k.dt) OVER (PARTITION BY k.series_code ORDER BY k.dt) AS prev_dt,
         lag(k.value) OVER (PARTITION BY k.series_code ORDER BY k.dt) AS prev_value
  FROM clean k JOIN series_catalog c ON c.series_code = k.series_code
),
uret AS (
  SELECT series_code, dt, prev_dt, value, prev_value,
         CASE WHEN transform = 'log_diff' THEN ln(value) - ln(prev_value)
              ELSE value - prev_value END AS ret
  FROM uret_base WHERE prev_dt IS NOT NULL
),
ulag AS (
  SELECT * FROM (
    SELECT series_code, dt, value, prev_value, ret,
           lag(ret, 1) OVER (PARTITION BY series_code ORDER BY dt) AS ret_lag1,
           lag(ret, 2) OVER (PARTITION BY series_code ORDER BY dt) AS ret_lag2,
           lag(ret, 3) OVER (PARTITION BY series_code ORDER BY dt) AS ret_lag3
    FROM uret)
  WHERE ret_lag1 IS NOT NULL AND ret_lag2 IS NOT NULL AND ret_lag3 IS NOT NULL
),
usplit AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY series_code ORDER BY dt)
                      > count(*) OVER (PARTITION BY series_code)
                        - (count(*) OVER (PARTITION BY series_code) + 4) // 5
                 THEN 'test' ELSE 'train' END AS split
  FROM ulag
),
ustats AS (
  SELECT series_code, """ + ", ".join(
    f"avg({c}) AS mean_{c}, stddev_pop({c}) AS std_{c}" for c in RET_COLUMNS) + """
  FROM usplit WHERE split = 'train' GROUP BY series_code
),
uscaled0 AS (
  SELECT u.series_code, u.dt, u.split, u.value, u.prev_value, """ + ", ".join(
    _scaled(c) for c in RET_COLUMNS) + """
  FROM usplit u JOIN ustats s ON s.series_code = u.series_code
),
uscaled AS (SELECT *, CAST(sign(s_ret) AS DOUBLE) AS label FROM uscaled0),
""" + _direction_fit_sql() + """,
upred AS (
  SELECT u.*, CAST(sign(f.intercept + f.w1 * u.s_ret_lag1 + f.w2 * u.s_ret_lag2
                        + f.w3 * u.s_ret_lag3) AS DOUBLE) AS prediction
  FROM uscaled u JOIN ufit f ON f.series_code = u.series_code WHERE f.w1 IS NOT NULL
)"""

UNIVERSE_RETURNS_SQL = "WITH" + UNIVERSE_CTE + """
SELECT series_code, dt, prev_dt, value, ret FROM uret"""

UNIVERSE_RETURN_SUMMARY_SQL = "WITH" + UNIVERSE_CTE + """
SELECT series_code, count(*) AS n, avg(ret) AS mean, stddev_pop(ret) AS std_pop,
       min(ret) AS min, max(ret) AS max, min(dt) AS first_dt, max(dt) AS last_dt
FROM uret GROUP BY series_code"""

UNIVERSE_LAG_FEATURES_SQL = "WITH" + UNIVERSE_CTE + """
SELECT series_code, dt, value, ret, ret_lag1, ret_lag2, ret_lag3 FROM ulag"""

UNIVERSE_CHRONO_SPLIT_SQL = "WITH" + UNIVERSE_CTE + """
SELECT series_code, count(*) AS rows,
       count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       min(dt) FILTER (WHERE split = 'test') AS first_test_dt
FROM usplit GROUP BY series_code"""

UNIVERSE_SCALER_STATS_SQL = "WITH" + UNIVERSE_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT series_code, '{c}' AS \"column\", mean_{c} AS mean, std_{c} AS std_pop FROM ustats"
    for c in RET_COLUMNS)

UNIVERSE_DIRECTION_OLS_SQL = "WITH" + UNIVERSE_CTE + """,
acc AS (
  SELECT series_code,
    avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS training,
    avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test
  FROM upred GROUP BY series_code
)
SELECT f.series_code, f.intercept, f.w1, f.w2, f.w3, a.training, a.test
FROM ufit f LEFT JOIN acc a ON a.series_code = f.series_code"""

UNIVERSE_OLS_PNL_SQL = "WITH" + UNIVERSE_CTE + """,
pnl AS (
  SELECT series_code, count(*) AS test_rows, sum(value - prev_value) AS final_base,
         sum(prediction * (value - prev_value)) AS final_pl,
         avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS test
  FROM upred WHERE split = 'test' GROUP BY series_code
)
SELECT f.series_code, coalesce(p.test_rows, 0) AS test_rows, p.final_base, p.final_pl, p.test
FROM ufit f LEFT JOIN pnl p ON p.series_code = f.series_code WHERE f.w1 IS NOT NULL"""

UNIVERSE_HISTOGRAM_SQL = "WITH" + UNIVERSE_CTE + """,
rng AS (
  SELECT series_code,
         CASE WHEN min(ret) = max(ret) THEN min(ret) - 0.5 ELSE min(ret) END AS lo,
         CASE WHEN min(ret) = max(ret) THEN max(ret) + 0.5 ELSE max(ret) END AS hi
  FROM uret GROUP BY series_code
),
rw AS (SELECT series_code, lo, (hi - lo) / 100 AS width FROM rng),
binned AS (
  SELECT series_code,
         greatest(least(CASE WHEN v < lo + k0 * width THEN k0 - 1
                             WHEN v >= lo + (k0 + 1) * width THEN k0 + 1
                             ELSE k0 END, 99), 0) AS bin
  FROM (SELECT u.series_code, u.ret AS v, r.lo, r.width, floor((u.ret - r.lo) / r.width) AS k0
        FROM uret u JOIN rw r ON r.series_code = u.series_code)
),
counts AS (SELECT series_code, bin, count(*) AS n FROM binned GROUP BY series_code, bin)
SELECT r.series_code, CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * r.width AS lower,
       r.lo + (g.bin + 1) * r.width AS upper, coalesce(c.n, 0) AS count
FROM rw r CROSS JOIN range(100) g(bin)
LEFT JOIN counts c ON c.series_code = r.series_code AND c.bin = g.bin"""

DAILY_ACTIVE_SERIES_SQL = "WITH" + JUDGED_CTE + """
SELECT dt, count(DISTINCT series_code) AS active_series FROM clean GROUP BY dt"""

UNIVERSE_CORE_CORRELATION_SQL = "WITH" + UNIVERSE_CTE + """,
panel_codes AS (
  SELECT series_code AS p_code, column_name FROM series_catalog WHERE column_name IS NOT NULL
),
pairs AS (
  SELECT a.series_code, p.p_code, p.column_name
  FROM (SELECT DISTINCT series_code FROM uret) a CROSS JOIN panel_codes p
  WHERE a.series_code <> p.p_code
),
pair_rows AS (
  SELECT a.series_code, b.series_code AS p_code, a.ret AS x, b.ret AS y
  FROM uret a JOIN uret b ON a.dt = b.dt
  WHERE b.series_code IN (SELECT p_code FROM panel_codes) AND a.series_code <> b.series_code
),
agg AS (
  SELECT series_code, p_code, count(*) AS common, corr(x, y) AS c,
         stddev_pop(x) AS sx, stddev_pop(y) AS sy
  FROM pair_rows GROUP BY series_code, p_code
)
SELECT p.series_code, p.column_name AS panel_column, coalesce(a.common, 0) AS common,
       CASE WHEN a.common >= 60 AND a.sx > 0 AND a.sy > 0 THEN a.c END AS corr
FROM pairs p LEFT JOIN agg a ON a.series_code = p.series_code AND a.p_code = p.p_code"""

UNIVERSE_SMA_CTE = "WITH" + JUDGED_CTE + """,
price_rows AS (
  SELECT k.series_code, k.dt, k.value AS price
  FROM clean k JOIN series_catalog c ON c.series_code = k.series_code WHERE c.kind = 'price'
),""" + sma_curves_sql("price_rows", "sma_configs") + """,
summary AS (
  SELECT g.series_code, g.config_id, coalesce(a.rows, 0) AS rows, a.final_base,
         a.final_sma_pl, a.long_share
  FROM (SELECT DISTINCT p.series_code, s.config_id FROM price_rows p CROSS JOIN sma_configs s) g
  LEFT JOIN (
    SELECT series_code, config_id, count(*) AS rows, sum(base) AS final_base,
           sum(sma_pl) AS final_sma_pl,
           avg(CASE WHEN held_position = 1 THEN 1.0 ELSE 0.0 END) AS long_share
    FROM curves GROUP BY series_code, config_id) a
  ON a.series_code = g.series_code AND a.config_id = g.config_id
)"""

UNIVERSE_SMA_CURVES_SQL = UNIVERSE_SMA_CTE + """
SELECT series_code, config_id, dt, price, sma_short, sma_long, held_position, base, sma_pl,
       cum_sma_pl FROM curves"""

UNIVERSE_SMA_SUMMARY_SQL = UNIVERSE_SMA_CTE + "\nSELECT * FROM summary"

UNIVERSE_SMA_BY_YEAR_SQL = UNIVERSE_SMA_CTE + """
SELECT series_code, config_id, CAST(year(dt) AS INTEGER) AS year, count(*) AS rows,
       sum(base) AS base_pl, sum(sma_pl) AS sma_pl,
       avg(CASE WHEN held_position = 1 THEN 1.0 ELSE 0.0 END) AS long_share
FROM curves GROUP BY series_code, config_id, year(dt)"""

UNIVERSE_SMA_TOP_SQL = UNIVERSE_SMA_CTE + """
SELECT config_id, CAST(rank AS INTEGER) AS rank, series_code, final_sma_pl FROM (
  SELECT config_id, series_code, final_sma_pl,
         row_number() OVER (PARTITION BY config_id ORDER BY final_sma_pl DESC, series_code) AS rank
  FROM summary WHERE rows > 0)
WHERE rank <= 10"""

UNIVERSE_PAIR_CORR_TOP_SQL = "WITH" + UNIVERSE_CTE + """,
pair_stats AS (
  SELECT a.series_code, b.series_code AS other_code, count(*) AS common,
         corr(a.ret, b.ret) AS c, stddev_pop(a.ret) AS sx, stddev_pop(b.ret) AS sy
  FROM uret a JOIN uret b ON a.dt = b.dt AND a.series_code <> b.series_code
  GROUP BY a.series_code, b.series_code
),
ranked_pairs AS (
  SELECT series_code, other_code, common, c AS corr,
         row_number() OVER (PARTITION BY series_code ORDER BY c DESC, other_code) AS rank
  FROM pair_stats WHERE common >= 250 AND sx > 0 AND sy > 0
)
SELECT series_code, CAST(rank AS INTEGER) AS rank, other_code, common, corr
FROM ranked_pairs WHERE rank <= 5"""
