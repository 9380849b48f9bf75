"""Choice of the Lasso penalty by cross-validation.

One pass over the train rows adds up the products of every pair of terms per fold.
The sums of four folds together give the fit that the fifth judges, for any number
of penalties, without reading the rows again.  A second pass scores all fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.linear import lasso_from_sums, product_sums, sums_of_row

KEPT = 1e-6  # weights closer to 0 count as 0
TIE = 1e-9  # mean accuracies this close count as equal


def penalty_search(train: DataFrame, features: list[str], penalties: list[float]) -> DataFrame:
    """(penalty, mean_accuracy, kept_features, is_best) from train rows with label and fold.

    kept_features have a weight when fitted on all rows.  Of equally good penalties
    the largest is best.  A fit that doesn't converge gives a warning.
    """
    spark = train.sparkSession
    rows = train.groupBy("fold").agg(*product_sums(features)).collect()
    by_fold = {row["fold"]: sums_of_row(row, features) for row in rows}

    def fitted(penalty: float, left_out: int | None = None) -> dict:
        parts = [sums for fold, sums in by_fold.items() if fold != left_out]
        return lasso_from_sums({pair: sum(part[pair] for part in parts) for pair in parts[0]}, features, penalty)

    fits = []
    for penalty in penalties if len(by_fold) > 1 else []:
        for fold in by_fold:
            weights = fitted(penalty, fold)
            fits.append((penalty, fold, weights["intercept"], [weights[f] for f in features]))
    weights = spark.createDataFrame(fits, "penalty double, fold int, intercept double, weights array<double>")
    products = F.zip_with(F.array(*features), "weights", lambda x, w: x * w)
    score = F.aggregate(products, F.col("intercept"), lambda total, x: total + x)
    hit = (F.signum(score) == F.col("label")).cast("double")
    means = train.join(F.broadcast(weights), "fold").groupBy("penalty", "fold").agg(F.avg(hit).alias("accuracy")).groupBy(
        "penalty").agg(F.avg("accuracy").alias("mean_accuracy")).collect()
    best = max((row.mean_accuracy for row in means), default=0.0)
    chosen = max((row.penalty for row in means if row.mean_accuracy >= best - TIE), default=None)
    result = []
    for penalty, accuracy in sorted(map(tuple, means)):
        all_rows = fitted(penalty)
        result.append((penalty, accuracy, sorted(f for f in features if abs(all_rows[f]) > KEPT), penalty == chosen))
    return spark.createDataFrame(
        result, "penalty double, mean_accuracy double, kept_features array<string>, is_best boolean")
