"""Whether the panel's latest returns forecast the next move of every series.

Each series gets its own least-squares fit of direction on the panel returns.  The
fits come from grouped sums: Spark adds up the products of every pair of terms per
series, and a batch of series is then solved at once from these small matrices.
No series' rows are ever collected.

The panel returns are carried forward to every day, so they join on a date.  They
have one row per day of the span, whatever the number of series.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.config import TEST_FRACTION_DENOMINATOR
from seriesflow.operators.currencies import carried_forward

FLAT = 1e-10  # share of the largest eigenvalue below which a combination of features counts as constant
UNDECIDED = 1e-9  # scores this close to 0 forecast neither direction


def forecast_rows(returns: DataFrame, panel_returns: DataFrame, features: list[str], last_day: _dt.date) -> DataFrame:
    """(series_code, is_test, dx, label, x): each return with the scaled panel returns known the date before.

    `returns` has series_code, dt, prev_dt, value, prev_value and ret, and
    `panel_returns` dt and the features.  The latest ceil(n/5) rows of a series are
    test rows.  Its train rows give the means and deviations for scaling.
    """
    known = carried_forward(panel_returns.select("dt", *features), last_day).drop("from_dt")
    rows = returns.join(F.broadcast(known.withColumnRenamed("dt", "prev_dt")), "prev_dt").na.drop("any", subset=features)
    whole = Window.partitionBy("series_code")
    n = F.count(F.lit(1)).over(whole)
    n_test = F.ceil(n / TEST_FRACTION_DENOMINATOR)
    place = F.row_number().over(whole.orderBy("dt"))
    rows = rows.select("series_code", "ret", *features, (F.col("value") - F.col("prev_value")).alias("dx"),
                       (place > n - n_test).alias("is_test"))

    def scaled(c: str) -> Column:
        train = F.when(~F.col("is_test"), F.col(c))
        deviation = F.stddev_pop(train).over(whole)
        return (F.col(c) - F.avg(train).over(whole)) / F.when(deviation == 0, 1.0).otherwise(deviation)

    return rows.select("series_code", "is_test", "dx", F.signum(scaled("ret")).alias("label"),
                       F.array(*map(scaled, features)).alias("x"))


def smallest_weights(sums: np.ndarray, k: int) -> np.ndarray:
    """Intercept and k weights of each row of `sums`; of equally good weights the ones with the smallest squares.

    A row holds the sums over 1, the features and the label of the products of every two, as a flat matrix.
    """
    s = sums.reshape(-1, k + 2, k + 2)
    n = s[:, :1, :1]
    centred = s - s[:, :, :1] * s[:, :1, :] / n
    weights = np.linalg.pinv(centred[:, 1:-1, 1:-1], rcond=FLAT, hermitian=True) @ centred[:, 1:-1, -1:]
    intercept = (s[:, :1, -1:] - s[:, :1, 1:-1] @ weights) / n
    return np.concatenate([intercept, weights], axis=1)[:, :, 0]


def direction_fits(rows: DataFrame, k: int) -> DataFrame:
    """(series_code, weights): least squares of the label on x over the train rows of each series, intercept first."""
    terms = [F.lit(1.0), *(F.col("x")[i] for i in range(k)), F.col("label")]
    sums = {(i, j): F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i in range(k + 2) for j in range(i + 1)}
    matrix = F.array(*(F.col(f"s{max(i, j)}_{min(i, j)}") for i in range(k + 2) for j in range(k + 2)))

    @F.pandas_udf("array<double>")
    def solve(batch: pd.Series) -> pd.Series:
        return pd.Series(list(smallest_weights(np.stack(batch.to_numpy()), k)) if len(batch) else [], dtype=object)

    return rows.where("NOT is_test").groupBy("series_code").agg(*sums.values()).select(
        "series_code", solve(matrix).alias("weights"))


def forecast_results(rows: DataFrame, fits: DataFrame, k: int) -> DataFrame:
    """Per series with train rows: row counts, accuracy, and the P&L over test rows of holding and of the forecast."""
    weights = F.col("weights")
    score = sum((weights[i + 1] * F.col("x")[i] for i in range(k)), weights[0])
    prediction = F.when(F.abs(score) <= UNDECIDED, 0.0).otherwise(F.signum(score))
    judged = rows.join(fits, "series_code").withColumn("prediction", prediction)
    hit, test = (F.col("prediction") == F.col("label")).cast("double"), F.col("is_test")
    return judged.groupBy("series_code").agg(
        F.count_if(~test).alias("train_rows"), F.count_if(test).alias("test_rows"),
        F.avg(F.when(~test, hit)).alias("training"), F.avg(F.when(test, hit)).alias("test"),
        F.sum(F.when(test, F.col("dx"))).alias("final_base"),
        F.sum(F.when(test, F.col("prediction") * F.col("dx"))).alias("final_pl"))
