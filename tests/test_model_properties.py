"""Properties the fitted models and back-tests must satisfy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow import jobs
from seriesflow.config import FEATURE_COLUMNS, FEATURES_A, FEATURES_B, FEATURES_C, StudyParams
from seriesflow.operators import classifiers as clf
from seriesflow.operators import linear
from seriesflow.plans.study import Study

# A reduced grid keeps the classifier machinery test quick; the registered
# jobs use the full grids of StudyParams().
SMALL = StudyParams(tree_max_depths=(3, 5), tree_min_samples_splits=(5,), forest_trees=5,
                    mlp_activations=("logistic", "tanh"), mlp_hidden_layers=((4, 3, 4),),
                    mlp_max_iter=30)


@pytest.fixture(scope="module")
def study(spark, tiny_dir):
    return Study(spark, tiny_dir)


@pytest.fixture(scope="module")
def train(study):
    return study.scaled_train().toPandas()


def test_scaled_train_columns_have_mean_zero_and_unit_deviation(train):
    for c in FEATURE_COLUMNS:
        v = train[c].to_numpy()
        assert abs(v.mean()) < 1e-9
        assert v.std() == pytest.approx(1.0, abs=1e-9) or v.std() < 1e-12


def test_split_sizes_and_order(study):
    s = study.split().toPandas()
    n = len(s)
    test = s[s.split == "test"]
    assert len(test) == -(-n // 5)
    assert s[s.split == "train"].dt.max() < test.dt.min()


def test_ols_residuals_are_orthogonal(study, train):
    for model, feats in (("regression", FEATURES_A), ("regression2", FEATURES_B)):
        coefs = study.coefficient_dict(model)
        x = train[feats].to_numpy()
        resid = train["label"].to_numpy() - coefs["intercept"] - x @ np.array([coefs[f] for f in feats])
        assert abs(resid.sum()) < 1e-8
        assert np.abs(x.T @ resid).max() < 1e-8


def test_lasso_optimality_conditions(study, train):
    alpha = study.params.lasso_alpha
    coefs = study.coefficient_dict("lasso")
    x = train[FEATURES_B].to_numpy()
    w = np.array([coefs[f] for f in FEATURES_B])
    resid = train["label"].to_numpy() - coefs["intercept"] - x @ w
    grad = x.T @ resid / len(resid)
    assert abs(resid.mean()) < 1e-9
    for g, wj in zip(grad, w):
        assert abs(g) <= alpha + 1e-7
        if wj != 0:
            assert g == pytest.approx(alpha * np.sign(wj), abs=1e-7)


def test_stronger_penalty_zeroes_no_fewer_weights(study):
    sums = linear.gram_sums(study.scaled_train(), FEATURES_B)
    zeros = [sum(1 for f in FEATURES_B if linear.lasso_from_sums(sums, FEATURES_B, a)[f] == 0)
             for a in (0.005, 0.02, 0.05, 1.0)]
    assert zeros == sorted(zeros) and zeros[-1] == len(FEATURES_B)
    all_zero = linear.lasso_from_sums(sums, FEATURES_B, 1.0)
    n = sums[("intercept", "intercept")]
    assert all_zero["intercept"] == pytest.approx(sums[("intercept", "label")] / n)


def test_folds_cover_train_rows_with_balanced_classes(study):
    f = study.folds().toPandas()
    assert len(f) == len(study.scaled_train().toPandas())
    for _, grp in f.groupby("label"):
        sizes = grp.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
        # Within a class, folds follow date order.
        assert list(grp.sort_values("dt").fold) == sorted(grp.fold)


def test_sma_timings_agree_and_cumulative_is_sum(spark, tiny_dir):
    a = jobs.sma_backtest(spark, tiny_dir).toPandas().set_index("dt")
    b = jobs.sma_backtest_shift_signal(spark, tiny_dir).toPandas().set_index("dt")
    shared = a.index.intersection(b.index)
    assert len(b) == len(a) + 1 and len(shared) == len(a)
    assert (a.loc[shared, "held_position"] == b.loc[shared, "held_position"]).all()
    assert np.allclose(a.loc[shared, "sma_pl"], b.loc[shared, "sma_pl"])
    assert a.sort_index().cum_sma_pl.iloc[-1] == pytest.approx(a.sma_pl.sum())
    assert b.sort_index().held_position.iloc[0] == -1


def test_histogram_counts_add_up(spark, tiny_dir):
    h = jobs.return_histogram(spark, tiny_dir).toPandas()
    n = jobs.return_count(spark, tiny_dir).first()["n"]
    assert len(h) == 100 and h["count"].sum() == n


def test_scaler_ignores_test_rows(spark, study):
    """Changing every test row leaves the fitted statistics unchanged."""
    prepared = study.prepared()
    shifted = prepared.select("dt", "split", *[
        F.when(F.col("split") == "test", F.col(c) * 10 + 7).otherwise(F.col(c)).alias(c)
        for c in FEATURE_COLUMNS])
    from seriesflow.operators import features
    a = {r["column"]: (r["mean"], r["std_pop"]) for r in study.stats().collect()}
    b = {r["column"]: (r["mean"], r["std_pop"]) for r in features.scaler_stats(
        shifted.filter(F.col("split") == "train")).collect()}
    assert a == b


def test_initial_weights_of_tanh_network_match_sigmoid_image():
    rng = np.random.default_rng(0)
    layers = [3, 4, 2, 3]
    x = rng.normal(size=3)
    flat_tanh_like = clf.initial_weights(layers, "tanh", seed=7)
    # Rebuild the tanh network from the same draws and compare outputs.
    gen = np.random.default_rng(7)
    mats = [clf._glorot(gen, layers[i], layers[i + 1], 6.0) for i in range(len(layers) - 1)]
    h = x
    for w, b in mats[:-1]:
        h = np.tanh(w @ h + b)
    want = mats[-1][0] @ h + mats[-1][1]
    pos, s = 0, x
    outs = None
    for i in range(len(layers) - 1):
        n_in, n_out = layers[i], layers[i + 1]
        w = np.array(flat_tanh_like[pos:pos + n_in * n_out]).reshape((n_out, n_in), order="F")
        pos += n_in * n_out
        b = np.array(flat_tanh_like[pos:pos + n_out])
        pos += n_out
        z = w @ s + b
        if i < len(layers) - 2:
            s = 1 / (1 + np.exp(-z))
        else:
            outs = z
    assert np.allclose(outs, want)


def test_classifier_stages_on_a_small_grid(spark, tiny_dir):
    s = Study(spark, tiny_dir, params=SMALL)
    grid = s.tree_grid().toPandas()
    assert len(grid) == 2 and grid.is_best.sum() == 1
    assert grid.mean_accuracy.between(0, 1).all()
    s.forest_stage()
    s.mlp_stage()
    imp = s.stage("forest_importance").toPandas()
    assert len(imp) == len(FEATURES_C) and (imp.importance >= 0).all()
    assert imp.importance.sum() == pytest.approx(1.0) or imp.importance.sum() == 0
    mlp = s.stage("mlp_grid").toPandas()
    assert list(mlp.activation) == ["logistic", "tanh"] and mlp.is_best.sum() == 1
    preds = s.model_predictions().toPandas()
    assert set(preds.model) == {"regression", "regression2", "lasso", "tree", "rf", "nn"}
    assert set(preds.prediction.unique()) <= {-1.0, 0.0, 1.0}
    board = s.leaderboard().toPandas()
    pnl = s.model_pnl().toPandas()
    flows = s.cashflows().toPandas()
    for _, r in board.iterrows():
        assert r.final_pl == pytest.approx(pnl[pnl.strategy == r.strategy].pl.sum())
        assert flows[flows.strategy == r.strategy].cash_flow.sum() == pytest.approx(r.final_pl)
        assert r["rank"] == 1 + (board.final_pl > r.final_pl).sum()
    report = s.report().toPandas()
    assert set(report.strategy) == {"base", "regression", "regression2", "lasso", "tree", "rf",
                                    "nn", "sma"}
