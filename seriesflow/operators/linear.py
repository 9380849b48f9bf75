"""Least squares and Lasso on sufficient statistics.

One distributed pass sums the products of every pair of terms (intercept,
features, label) over the training rows; Spark aggregates it partially on
every partition, so the cost grows with rows but the result is a
(k+2) x (k+2) table.  The small normal equations are then solved on the
driver: exactly for least squares, by coordinate descent on the covariance
matrix for the Lasso objective (1/(2n)) * RSS + alpha * ||w||_1.  Predictions
go back into the plan as literal weights, so scoring every row stays a
JVM-side projection.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.linalg import SqlExpr, cramer3, centred_system
from seriesflow.config import FEATURES_A
from seriesflow.operators.features import FEATURES_CTE


def _pairs(names: list[str]):
    for i, a in enumerate(names):
        for b in names[i:]:
            yield a, b


def product_sums(features: list[str], label: str = "label") -> list:
    """Aggregates that sum the products of every pair of (intercept, features, label)."""
    names = ["intercept", *features, label]
    col = {"intercept": F.lit(1.0), **{c: F.col(c) for c in features}, label: F.col(label)}
    return [F.sum(col[a] * col[b]).alias(f"{a}__{b}") for a, b in _pairs(names)]


def gram_sums(df: DataFrame, features: list[str], label: str = "label") -> dict:
    """Sums of products of every pair of (intercept, features, label)."""
    return sums_of_row(df.agg(*product_sums(features, label)).first(), features, label)


def sums_of_row(row, features: list[str], label: str = "label") -> dict:
    """The sums in a row of `product_sums`, by pair in either order."""
    sums = {}
    for a, b in _pairs(["intercept", *features, label]):
        v = row[f"{a}__{b}"]
        sums[(a, b)] = sums[(b, a)] = 0.0 if v is None else float(v)
    return sums


def gram_matrix(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Long form (row_term, col_term, value) of the cross-product sums."""
    names = ["intercept", *features, label]
    one = df.agg(*product_sums(features, label))
    entries = []
    for a, b in _pairs(names):
        entries.append(f"'{a}', '{b}', `{a}__{b}`")
        if a != b:
            entries.append(f"'{b}', '{a}', `{a}__{b}`")
    return one.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (row_term, col_term, value)")


def _system(sums: dict, features: list[str], label: str):
    n = sums[("intercept", "intercept")]
    sx = np.array([sums[("intercept", f)] for f in features])
    sy = sums[("intercept", label)]
    sxx = np.array([[sums[(a, b)] for b in features] for a in features])
    sxy = np.array([sums[(f, label)] for f in features])
    return n, sx, sy, sxx, sxy


def ols_from_sums(sums: dict, features: list[str], label: str = "label") -> dict | None:
    """Least-squares intercept and weights; None without rows.

    Constant or collinear features leave many solutions; the one with the
    smallest weights is taken, so a constant feature weighs 0.
    """
    n, sx, sy, sxx, sxy = _system(sums, features, label)
    if n == 0:
        return None
    cov = sxx - np.outer(sx, sx) / n
    rhs = sxy - sx * sy / n
    if np.linalg.matrix_rank(cov) < len(features):
        w = np.linalg.lstsq(cov, rhs, rcond=1e-10)[0]
    else:
        w = np.linalg.solve(cov, rhs)
    b = (sy - sx @ w) / n
    return {"intercept": float(b), **{f: float(v) for f, v in zip(features, w)}}


def lasso_from_sums(sums: dict, features: list[str], alpha: float,
                    label: str = "label", tol: float = 1e-13,
                    max_sweeps: int = 100_000) -> dict:
    """Lasso by cyclic coordinate descent on the centred covariance matrix.

    Minimises (1/(2n)) * sum (y - b - w.x)^2 + alpha * sum |w_j| with an
    unpenalised intercept; weights at 0 are exactly 0.
    """
    n, sx, sy, sxx, sxy = _system(sums, features, label)
    mx, my = sx / n, sy / n
    c = sxx / n - np.outer(mx, mx)
    r = sxy / n - mx * my
    w = np.zeros(len(features))
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(len(features)):
            if c[j, j] <= 0:
                new = 0.0
            else:
                rho = r[j] - c[j] @ w + c[j, j] * w[j]
                new = 0.0 if abs(rho) <= alpha else np.sign(rho) * (abs(rho) - alpha) / c[j, j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    else:
        warnings.warn(f"Lasso weights still move by {biggest:.1e} after {max_sweeps} sweeps", stacklevel=2)
    b = my - mx @ w
    return {"intercept": float(b), **{f: float(v) for f, v in zip(features, w)}}


def coefficient_table(spark: SparkSession, model: str, coefs: dict,
                      features: list[str]) -> DataFrame:
    """(model, feature, weight) rows: intercept first, then features."""
    rows = [(model, "intercept", coefs["intercept"])]
    rows += [(model, f, coefs[f]) for f in features]
    return spark.createDataFrame(rows, "model string, feature string, weight double")


def linear_score(coefs: dict, features: list[str]):
    """b + w.x as a Column with literal weights."""
    expr = F.lit(coefs["intercept"])
    for f in features:
        expr = expr + F.lit(coefs[f]) * F.col(f)
    return expr


def sign_predictions(df: DataFrame, coefs: dict, features: list[str]) -> DataFrame:
    """Adds `prediction` = sign(b + w.x) in {-1.0, 0.0, 1.0}."""
    return df.withColumn("prediction", F.signum(linear_score(coefs, features)))


def accuracy_by_split(pred: DataFrame, model: str) -> DataFrame:
    """One row: model, training and test share of prediction == label."""
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return pred.groupBy().agg(
        F.avg(F.when(F.col("split") == "train", hit)).alias("training"),
        F.avg(F.when(F.col("split") == "test", hit)).alias("test"),
    ).select(F.lit(model).alias("model"), "training", "test")


def ols3_sql(source: str, features: list[str], label: str = "label") -> str:
    """SQL computing intercept b and w1..w3 of a 3-feature fit in closed form.

    `source` is a relation with the feature and label columns; the query
    returns one row (b, w1, w2, w3) from Cramer's rule on the centred
    normal equations.
    """
    sums = {0: SqlExpr("s0"), 1: SqlExpr("s1"), 2: SqlExpr("s2"), "y": SqlExpr("sy")}
    for i in range(3):
        for j in range(i, 3):
            sums[(i, j)] = SqlExpr(f"s{i}{j}")
        sums[(i, "y")] = SqlExpr(f"s{i}y")
    n = SqlExpr("n")
    a, r = centred_system(sums, n)
    det, nums = cramer3(a, r)
    aggs = ["count(*) AS n", f"sum({label}) AS sy"]
    for i, f in enumerate(features):
        aggs.append(f"sum({f}) AS s{i}")
        aggs.append(f"sum({f} * {label}) AS s{i}y")
        for j in range(i, 3):
            aggs.append(f"sum({f} * {features[j]}) AS s{i}{j}")
    ws = [f"{nums[i]} / {det}" for i in range(3)]
    return (f"SELECT (sy - ({ws[0]}) * s0 - ({ws[1]}) * s1 - ({ws[2]}) * s2) / n AS b, "
            f"{ws[0]} AS w1, {ws[1]} AS w2, {ws[2]} AS w3 "
            f"FROM (SELECT {', '.join(aggs)} FROM {source})")


# Reference SQL of the three-feature model over the study's scaled frame.

_TERMS = {"intercept": "1.0", **{f: f for f in FEATURES_A}, "label": "label"}

GRAM_MATRIX_SQL = "WITH" + FEATURES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS row_term, '{b}' AS col_term, sum({ea} * {eb}) AS value FROM scaled_train_wide"
    for a, ea in _TERMS.items() for b, eb in _TERMS.items())

_OLS_A_CTE = "WITH" + FEATURES_CTE + """,
ols_a AS (""" + ols3_sql("scaled_train_wide", FEATURES_A) + """),
ols_a_pred AS (
  SELECT s.dt, s.split, s.label,
         CAST(sign(o.b + o.w1 * s.return_usdjpy_lag1 + o.w2 * s.return_usdjpy_lag2
                   + o.w3 * s.return_usdjpy_lag3) AS DOUBLE) AS prediction
  FROM scaled_wide s, ols_a o
)"""

OLS_A_COEF_SQL = _OLS_A_CTE + """
SELECT 'regression' AS model, 'intercept' AS feature, b AS weight FROM ols_a
UNION ALL SELECT 'regression', 'return_usdjpy_lag1', w1 FROM ols_a
UNION ALL SELECT 'regression', 'return_usdjpy_lag2', w2 FROM ols_a
UNION ALL SELECT 'regression', 'return_usdjpy_lag3', w3 FROM ols_a"""

OLS_A_PREDICTIONS_SQL = _OLS_A_CTE + "\nSELECT dt, split, label, prediction FROM ols_a_pred"

OLS_A_SCORE_SQL = _OLS_A_CTE + """
SELECT 'regression' AS model,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS training,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test
FROM ols_a_pred"""
