"""Stratified ordered folds and cross-validated MLlib classifiers.

Folds: within each direction class, rows in date order are dealt into five
folds so that fold sizes follow positions p mod 5 over the class's block
of the label-sorted row list (see `cv_folds`).  Classifiers are MLlib
estimators cross-validated over that fold column: each candidate
trains on four folds and is scored on the fifth, and the best candidate
(highest mean accuracy, ties to the lowest index) is refitted on all
training rows.  Training is distributed by MLlib; only candidate lists and
fitted model summaries live on the driver.

Decision-tree growth has no "minimum rows to split a node" setting in
MLlib; `minInstancesPerNode = ceil(k / 2)` makes every split leave at least
that many rows on each side, so a node with fewer than k rows is never
split.  MLlib's perceptron has sigmoid hidden layers only; a tanh network
is the same family of functions (tanh(z) = 2 sigmoid(2z) - 1), so the tanh
candidate starts from the exact sigmoid image of a tanh-initialised network
and is then trained by MLlib.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassificationModel, DecisionTreeClassifier, MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier, RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from seriesflow.config import N_FOLDS, SEED
from seriesflow.operators.features import FEATURES_CTE

LABEL_INDEX = "label_index"
CLASSES = [-1.0, 1.0, 0.0]  # labels by class index; most data have no 0, and then it has no output
SAVED_MODELS = {  # how to load the saved model of each name
    "tree": DecisionTreeClassificationModel, "rf": RandomForestClassificationModel,
    "nn": MultilayerPerceptronClassificationModel,
}
ROWS_PER_PARTITION = 200_000  # training rows per partition of the model frame


def _folds_before(x, i: int):
    """Number of integers p in [0, x) with p mod 5 == i."""
    return F.greatest(F.ceil((x - F.lit(i)) / N_FOLDS), F.lit(0))


def cv_folds(labelled: DataFrame) -> DataFrame:
    """(dt, label, fold) for training rows, stratified and in date order."""
    classes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    offset = F.coalesce(
        F.sum("n_c").over(Window.orderBy("label").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    classes = classes.withColumn("off_c", offset)
    counts = [(_folds_before(F.col("off_c") + F.col("n_c"), i) - _folds_before(F.col("off_c"), i))
              for i in range(N_FOLDS)]
    bounds = []
    total = F.lit(0)
    for i in range(N_FOLDS - 1):
        total = total + counts[i]
        bounds.append(total.alias(f"b{i}"))
    classes = classes.select("label", *bounds)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("dt")) - 1
    rows = labelled.select("dt", "label", rank.alias("r"))
    joined = rows.join(F.broadcast(classes), "label", "inner")
    fold = sum((F.col("r") >= F.col(f"b{i}")).cast("int") for i in range(N_FOLDS - 1))
    return joined.select("dt", "label", fold.cast("int").alias("fold"))


def model_frame(scaled: DataFrame, features: list[str]) -> DataFrame:
    """Adds the feature vector and class index used by the classifiers."""
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(scaled)
    return assembled.withColumn(LABEL_INDEX, (F.array_position(F.array(*map(F.lit, CLASSES)), F.col("label").cast("double")) - 1).cast("double"))


def _evaluator() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(
        labelCol=LABEL_INDEX, predictionCol="prediction", metricName="accuracy")


class CrossValidation:
    """Mean validation accuracy per candidate and the best candidate refitted on all rows."""

    def __init__(self, avg_metrics: list[float], best_model):
        self.avgMetrics = avg_metrics
        self.bestModel = best_model


def cross_validate(estimator: Estimator, param_maps: list, train: DataFrame,
                   parallelism: int = 8) -> CrossValidation:
    """Fit every candidate on four folds, score on the fifth, refit the best.

    The split and the score are those of MLlib's `CrossValidator` with
    `foldCol="fold"`: fold i validates the model fitted on the other folds,
    and a candidate's score is its mean accuracy over the five folds.  All
    (fold, candidate) fits are submitted at once to a pool of `parallelism`
    driver threads instead of fold after fold.  Each fit over the training
    frame (one row per date) is a chain of small Spark jobs, so fits side by
    side keep the executors busy.
    """
    maps = param_maps or [{}]
    col = F.col("fold")
    splits = [(train.filter(col != i).cache(), train.filter(col == i).cache())
              for i in range(N_FOLDS)]
    evaluator = _evaluator()

    def fit_and_score(task: tuple[int, int]) -> tuple[int, int, float]:
        i, j = task
        fit_rows, held_out = splits[i]
        model = estimator.copy(maps[j]).fit(fit_rows)  # own copy per thread
        return i, j, evaluator.evaluate(model.transform(held_out))

    in_session = inheritable_thread_target(train.sparkSession)
    tasks = [(i, j) for i in range(N_FOLDS) for j in range(len(maps))]
    scores = np.zeros((N_FOLDS, len(maps)))
    pool = ThreadPool(processes=max(1, min(parallelism, len(tasks))))
    try:
        for i, j, metric in pool.imap_unordered(in_session(fit_and_score), tasks):
            scores[i, j] = metric
    finally:
        pool.close()
        for fit_rows, held_out in splits:
            fit_rows.unpersist()
            held_out.unpersist()
    metrics = [float(m) for m in np.mean(scores, axis=0)]
    best = best_index(metrics)
    return CrossValidation(metrics, estimator.copy(maps[best]).fit(train))


def min_instances_for_split(min_samples_split: int) -> int:
    """Rows each child must keep so that nodes under k rows are not split."""
    return max(1, math.ceil(min_samples_split / 2))


def tree_candidates(max_depths, min_samples_splits) -> list[tuple[int, int]]:
    """Candidate (max_depth, min_samples_split), depth major."""
    return [(d, k) for d in max_depths for k in min_samples_splits]


def tree_estimator(max_bins: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol=LABEL_INDEX,
                                  impurity="gini", seed=SEED, maxBins=max_bins)


def tree_param_maps(est: DecisionTreeClassifier, candidates) -> list:
    return [{est.maxDepth: d, est.minInstancesPerNode: min_instances_for_split(k)}
            for d, k in candidates]


def forest_estimator(max_depth: int, min_samples_split: int, trees: int,
                     max_bins: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol=LABEL_INDEX, impurity="gini", seed=SEED,
        numTrees=trees, maxDepth=max_depth,
        minInstancesPerNode=min_instances_for_split(min_samples_split),
        featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0,
        maxBins=max_bins, maxMemoryInMB=1024, cacheNodeIds=True)


def mlp_candidates(activations, hidden_layers) -> list[tuple[str, tuple]]:
    """Candidate (activation, hidden layer widths), activation major."""
    return [(a, tuple(h)) for a in activations for h in hidden_layers]


def _glorot(rng: np.random.Generator, fan_in: int, fan_out: int, factor: float):
    bound = math.sqrt(factor / (fan_in + fan_out))
    w = rng.uniform(-bound, bound, size=(fan_out, fan_in))
    b = rng.uniform(-bound, bound, size=fan_out)
    return w, b


def initial_weights(layers: list[int], activation: str, seed: int = SEED) -> list[float]:
    """Starting weights in MLlib's layout (per layer: W column-major, then b).

    Weights are drawn uniformly in +-sqrt(f / (fan_in + fan_out)), f = 2 for
    logistic and 6 for tanh layers.  A tanh network h = tanh(W x + b) is
    rewritten exactly in sigmoid units s = (h + 1) / 2: the first layer
    becomes (2W, 2b), later hidden layers (4W, 2(b - W 1)) and the output
    layer (2W, b - W 1), so the starting function equals the tanh network's.
    """
    rng = np.random.default_rng(seed)
    factor = 2.0 if activation == "logistic" else 6.0
    mats = [_glorot(rng, layers[i], layers[i + 1], factor) for i in range(len(layers) - 1)]
    if activation == "tanh":
        mapped = []
        last = len(mats) - 1
        for i, (w, b) in enumerate(mats):
            if i == 0:
                mapped.append((2 * w, 2 * b))
            elif i < last:
                mapped.append((4 * w, 2 * (b - w.sum(axis=1))))
            else:
                mapped.append((2 * w, b - w.sum(axis=1)))
        mats = mapped
    flat = []
    for w, b in mats:
        flat.extend(w.flatten(order="F").tolist())
        flat.extend(b.tolist())
    return flat


def mlp_estimator(max_iter: int, tol: float) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        featuresCol="features", labelCol=LABEL_INDEX, seed=SEED, maxIter=max_iter,
        tol=tol, solver="l-bfgs", blockSize=1024)


def mlp_param_maps(est: MultilayerPerceptronClassifier, candidates, n_features: int,
                   n_classes: int) -> list:
    """Settings per candidate; `n_classes` is one more than the largest class index in the train rows."""
    maps = []
    for activation, hidden in candidates:
        layers = [n_features, *hidden, n_classes]
        maps.append({est.layers: layers,
                     est.initialWeights: Vectors.dense(initial_weights(layers, activation))})
    return maps


def best_index(metrics: list[float]) -> int:
    """Highest mean accuracy, ties to the lowest candidate."""
    best = 0
    for i, m in enumerate(metrics):
        if m > metrics[best]:
            best = i
    return best


def class_predictions(model, frame: DataFrame) -> DataFrame:
    """(dt, split, label, prediction) with predictions mapped back to -1/0/1."""
    return model.transform(frame).select("dt", "split", "label", predicted_label().alias("prediction"))


def predicted_label():
    """The label (-1, 0 or 1) of a class index in the column prediction."""
    return F.element_at(F.array(*map(F.lit, CLASSES)), (F.col("prediction") + 1).cast("int"))


def importances(model, features: list[str]) -> list[tuple[str, float]]:
    """Normalised impurity-decrease importances per feature."""
    vec = model.featureImportances.toArray()
    return [(f, float(vec[i])) for i, f in enumerate(features)]


# Reference SQL of the fold assignment.

CV_FOLDS_SQL = "WITH" + FEATURES_CTE + """,
lab AS (SELECT dt, label FROM labels WHERE split = 'train'),
cls AS (
  SELECT label, count(*) AS n_c,
         coalesce(sum(count(*)) OVER (ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING), 0) AS off_c
  FROM lab GROUP BY label
),
cnt AS (
  SELECT label, f.i,
         greatest(ceil((off_c + n_c - f.i) / 5), 0) - greatest(ceil((off_c - f.i) / 5), 0) AS c
  FROM cls, range(5) f(i)
),
bnd AS (SELECT label, i, sum(c) OVER (PARTITION BY label ORDER BY i) AS upto FROM cnt),
fold_rank AS (SELECT dt, label, row_number() OVER (PARTITION BY label ORDER BY dt) - 1 AS r FROM lab)
SELECT r.dt, r.label,
       CAST((SELECT count(*) FROM bnd b WHERE b.label = r.label AND b.upto <= r.r) AS INTEGER) AS fold
FROM fold_rank r"""
