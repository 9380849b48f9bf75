"""Forecasts from saved models, the penalty search and the year-by-year study, with small grids."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow import jobs
from seriesflow.config import FEATURES_A, FEATURES_B, MODELS, StudyParams
from seriesflow.operators import classifiers
from seriesflow.operators.linear import lasso_from_sums
from seriesflow.plans.study import Study

SMALL = StudyParams(tree_max_depths=(3,), tree_min_samples_splits=(3, 20), forest_trees=3, mlp_activations=("logistic",),
                    mlp_hidden_layers=((4, 4, 4),), mlp_max_iter=5, first_test_year=2020)


@pytest.fixture(scope="module")
def study(spark, tiny_dir):
    return Study(spark, tiny_dir, SMALL)


def test_next_move_comes_from_saved_models(study, spark, tiny_dir, monkeypatch):
    first = {r.model: r for r in study.next_move().collect()}
    monkeypatch.setattr(classifiers, "cross_validate", lambda *args: 1 / 0)
    again = {r.model: r for r in Study(spark, tiny_dir, SMALL).next_move().collect()}
    assert first == again and set(first) == set(MODELS)
    latest = study.returns().orderBy(F.desc("dt")).limit(3).collect()
    stats = {r["column"]: r for r in study.stats_rows()}
    for model, own in (("regression", FEATURES_A), ("regression2", FEATURES_B), ("lasso", FEATURES_B)):
        weights = study.coefficient_dict(model)
        score = weights["intercept"]
        for name in own:
            column, lag = name.rsplit("_lag", 1)
            score += weights[name] * (latest[int(lag) - 1][column] - stats[name]["mean"]) / stats[name]["std_pop"]
        assert first[model].score == pytest.approx(score) and first[model].prediction == np.sign(score)
    assert all(r.as_of == latest[0].dt and r.prediction in (-1, 0, 1) for r in first.values())


def test_penalty_search_matches_fits_on_four_folds(study, spark, tiny_dir):
    found = {r.penalty: r for r in study.lasso_penalties().collect()}
    rows = study.scaled_train().join(study.folds().select("dt", "fold"), "dt").toPandas()
    assert list(found) == list(SMALL.lasso_penalties)
    for penalty in (0.02, 0.1):
        shares = []
        for fold in range(5):
            fit, held = rows[rows.fold != fold], rows[rows.fold == fold]
            terms = {"intercept": np.ones(len(fit)), **{c: fit[c].to_numpy() for c in [*FEATURES_B, "label"]}}
            weights = lasso_from_sums({(a, b): x @ y for a, x in terms.items() for b, y in terms.items()}, FEATURES_B, penalty)
            score = weights["intercept"] + held[FEATURES_B].to_numpy() @ [weights[f] for f in FEATURES_B]
            shares.append((np.sign(score) == held.label).mean())
        assert found[penalty].mean_accuracy == pytest.approx(np.mean(shares), abs=0.002)
    best = max(r.mean_accuracy for r in found.values())
    assert [p for p, r in found.items() if r.is_best] == [max(p for p, r in found.items() if r.mean_accuracy >= best - 1e-9)]
    weights = {r.feature: r.weight for r in jobs.lasso_coef(spark, tiny_dir).collect()}
    assert found[0.02].kept_features == sorted(f for f in FEATURES_B if weights[f] != 0)
