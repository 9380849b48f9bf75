"""A quality classifier on statistics of a text: regularised quadratic discriminant.

Each class of labelled documents gets a normal distribution over the
statistics.  Its covariance is shrunk towards that of all classes together,
and that towards its diagonal.  The score compares the two log densities; with the
inverse of a covariance's Cholesky factor at hand, a Mahalanobis distance is the
length of one product.

The means and covariances come from sums over all labelled documents, so
nothing is sampled.  A null text counts as empty.  Every row gets a score,
repeated rows the same one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.text_counts import with_text_counts

MARKS = {"n_digits": "[0-9]", "n_capitals": "[A-Z]", "n_marks": "[.,;:!?]", "n_exclaimed": "!"}


def text_statistics(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the array column `statistics`: logs of the sizes, and logs of shares, so that tails stay short."""
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = with_text_counts(rows, text).withColumns({
        "n_distinct": F.size(F.array_distinct("words")),
        **{name: F.regexp_count(whole, F.lit(pattern)) for name, pattern in MARKS.items()}})

    def share(part: str, of: str) -> Column:
        return F.log((F.col(part) + 0.5) / (F.col(of) + 10.0))

    return counted.withColumn("statistics", F.array(
        F.log1p("n_words"), share("word_chars", "n_words"), share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"), share("n_distinct", "n_words"),
        share("n_digits", "word_chars"), share("n_capitals", "word_chars"), share("n_marks", "n_words"),
        share("n_exclaimed", "word_chars")))


@dataclass(frozen=True)
class ClassDensity:
    log_share: float
    mean: np.ndarray
    whiten: np.ndarray  # inverse of the Cholesky factor of the covariance
    log_det: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.log_share - self.log_det - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(1)


def fit_densities(labelled: DataFrame, pooled: float = 0.1, diagonal: float = 0.1) -> dict[int, ClassDensity]:
    """The density of each label, from the columns label and statistics.

    `pooled` is the weight of the covariance of all classes together in each
    class's own, `diagonal` that of the diagonal in the result.  No labelled
    rows give no densities.
    """
    first = labelled.select("statistics").first()
    if first is None:
        return {}
    size = len(first["statistics"])
    terms = {(i, j): F.col("statistics")[i] * (F.col("statistics")[j] if j >= 0 else F.lit(1.0))
             for i in range(size) for j in range(-1, i + 1)}
    sums = labelled.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*(F.sum(x) for x in terms.values())).alias("sums")).collect()
    total = sum(row["n"] for row in sums)
    moments = {}
    for row in sums:
        mean, square = np.zeros(size), np.zeros((size, size))
        for (i, j), value in zip(terms, row["sums"]):
            if j < 0:
                mean[i] = value / row["n"]
            else:
                square[i, j] = square[j, i] = value / row["n"]
        moments[row["label"]] = row["n"] / total, mean, square - np.outer(mean, mean)
    together = sum(share * cov for share, _, cov in moments.values())
    densities = {}
    for label, (share, mean, cov) in moments.items():
        cov = (1 - pooled) * cov + pooled * together
        cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(cov)) + 1e-6 * np.eye(size)
        factor = np.linalg.cholesky(cov)
        densities[label] = ClassDensity(
            float(np.log(share)), mean, np.linalg.inv(factor), float(np.log(np.diag(factor)).sum()))
    return densities


def score_column(statistics: str, densities: dict[int, ClassDensity]) -> Column:
    """Probability of label 1 for an array column of statistics; 0.5 unless both labels have a density."""
    if len(densities) < 2:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        x = np.stack(rows.to_numpy()) if len(rows) else np.zeros((0, 1))
        odds = densities[0].log_density(x) - densities[1].log_density(x)
        return pd.Series(1 / (1 + np.exp(np.clip(odds, -50, 50))))

    return score(statistics)
