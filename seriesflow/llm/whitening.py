"""Whitening of embeddings: uncorrelated components of variance 1, those of most variance first.

Every task reduces its centred rows to a triangle with the same inner products, by QR
of one block after another; triangles are stacked and reduced again until few
are left.  The last one gives the directions, by way of its bidiagonal form.

Vectors that are null or hold nulls or numbers that aren't finite are dropped, and so
are those of another length than most.  Repeated vectors count once in the fit.
Directions without variance have no component, so equal vectors, or an
empty table, give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.singular_vectors import right_singular
from seriesflow.llm.storage import stored

STACKED = 32  # triangles that one task, or the driver, reduces together
FLAT = 1e-20  # share of all variance below which a direction counts as flat


@dataclass(frozen=True)
class Whitening:
    n: int  # distinct vectors
    sums: np.ndarray  # of each dimension
    total: float  # variance over all dimensions
    variances: np.ndarray  # of each component
    directions: np.ndarray  # a unit vector in each column


def whole_vectors(rows: DataFrame, vector: str, steps: int = 256) -> DataFrame:
    """Rows with a valid vector, and the vector in whole steps of 1 / `steps` as the column x."""
    valid = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(valid).withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def triangles(rows: DataFrame, size: int, n: int = 1, sums: np.ndarray | None = None) -> DataFrame:
    """Reduce the rows x of each task, after n * x - sums, to at most `size` rows with the same inner products."""
    centre = np.zeros(size) if sums is None else sums.astype(float)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, size))
        for batch in batches:
            if len(batch):
                triangle = np.linalg.qr(np.vstack([triangle, n * matrix(batch["x"]).astype(float) - centre]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(list(triangle), pa.list_(pa.float64()))], ["x"])

    return rows.select("x").mapInArrow(reduce, "x array<double>")


def fit_whitening(rows: DataFrame, components: int) -> Whitening:
    """The first `components` directions of the distinct vectors x."""
    size = rows.agg(F.mode(F.size("x"))).first()[0] or 0
    distinct = stored(rows.where(F.size("x") == size).select("x").distinct(), "distinct-vectors")
    n, *sums = distinct.agg(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(size))).first()
    if not n or not size:
        return Whitening(0, np.zeros(size, np.int64), 0.0, np.zeros(0), np.zeros((size, 0)))
    sums = np.array(sums, np.int64)
    reduced = stored(triangles(distinct, size, n, sums), "triangles")
    while (left := reduced.count()) > STACKED * size:
        reduced = stored(triangles(reduced.repartition(-(-left // (STACKED * size))), size), "triangles")
    stack = np.array([row.x for row in reduced.collect()]).reshape(-1, size) / n
    triangle = np.linalg.qr(np.vstack([stack, np.zeros((size, size))]), mode="r")
    total = float((triangle ** 2).sum()) / n
    squares, directions = right_singular(triangle, components)
    steep = squares / n > FLAT * total
    return Whitening(n, sums, total, squares[steep] / n, directions[:, steep])


def whitened(x: Column, fit: Whitening) -> Column:
    """A struct of the components of a vector, and `deviation`, the sum of (n * x - sums) ** 2.

    The deviation is exact, and null if it is too large for a long.
    """
    scaled = fit.directions / (fit.n * np.sqrt(fit.variances))

    @F.arrow_udf("components array<double>, deviation long")
    def project(rows: pa.Array) -> pa.Array:
        vectors = matrix(rows) if len(rows) else np.zeros((0, len(fit.sums)), np.int64)
        centred = fit.n * vectors.astype(float) - fit.sums
        exact = ((fit.n * vectors - fit.sums) ** 2).sum(1)
        deviation = pa.array(exact, pa.int64(), mask=(centred ** 2).sum(1) >= 2.0 ** 63)
        components = pa.array(list(centred @ scaled), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([components, deviation], ["components", "deviation"])

    return project(x)


def identity_error(rows: DataFrame, fit: Whitening) -> float:
    """The largest difference between the covariance of the whitened distinct vectors x and the identity."""
    k = len(fit.variances)
    if not k:
        return 0.0
    parts = F.col("w.components")
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    found = rows.where(F.size("x") == len(fit.sums)).select("x").distinct().select(whitened(F.col("x"), fit).alias("w")).agg(
        *(F.covar_pop(parts[i], parts[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened_components(rows: DataFrame, vector: str, components: int = 4, carry: list[str] | None = None) -> DataFrame:
    """A row for each row with a valid vector and each of its first components.

    Beside the columns `carry` (all by default, in the struct `row`): component from 1,
    n, deviation, whitened, explained (its share of all variance) and identity_error.
    """
    whole = whole_vectors(rows.select(F.struct(*(carry or rows.columns)).alias("row"), F.col(vector).alias("vector")), "vector")
    fit = fit_whitening(whole, components)
    shares = F.array(*(F.lit(float(v / fit.total)) for v in fit.variances)) if len(fit.variances) else F.lit([0.0])
    found = whole.where(F.size("x") == len(fit.sums)).select("row", whitened(F.col("x"), fit).alias("w"))
    return found.select("row", "w.deviation", F.posexplode("w.components").alias("at", "whitened")).select(
        "row", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(identity_error(whole, fit)).alias("identity_error"))
