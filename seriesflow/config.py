"""Fixed names and default parameters of the study.

The panel, the feature sets and the model grids below are the definition of
the study: changing them changes what is computed, so they live in one place.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Inclusive business-date span of the study.
SPAN_START = _dt.date(2009, 1, 1)
SPAN_END = _dt.date(2021, 6, 20)

# Panel columns in panel order, and which ones are prices (log returns)
# versus rates (plain differences).
PANEL_COLUMNS = [
    "fx_usdjpy", "fx_eurusd", "fx_gbpusd", "fx_audusd", "fx_nzdusd",
    "ir_jpy", "ir_usd", "oil", "stock_us", "stock_jp",
]
PRICE_COLUMNS = [
    "fx_usdjpy", "fx_eurusd", "fx_gbpusd", "fx_audusd", "fx_nzdusd",
    "oil", "stock_us", "stock_jp",
]
RATE_COLUMNS = ["ir_jpy", "ir_usd"]

# Name of the return column made from each panel column.
RETURN_NAMES = {
    "fx_usdjpy": "return_usdjpy", "fx_eurusd": "return_eurusd",
    "fx_gbpusd": "return_gbpusd", "fx_audusd": "return_audusd",
    "fx_nzdusd": "return_nzdusd", "oil": "return_oil",
    "stock_us": "return_stock_us", "stock_jp": "return_stock_jp",
    "ir_jpy": "return_ir_jpy", "ir_usd": "return_ir_usd",
}
# Return columns in the order they are added to the frame.
RETURN_COLUMNS = [
    "return_usdjpy", "return_eurusd", "return_gbpusd", "return_audusd",
    "return_nzdusd", "return_oil", "return_stock_us", "return_stock_jp",
    "return_ir_jpy", "return_ir_usd",
]
BASE_COLUMNS = PANEL_COLUMNS + RETURN_COLUMNS
LAGS = (1, 2, 3)
LAG_COLUMNS = [f"{c}_lag{k}" for c in BASE_COLUMNS for k in LAGS]
FEATURE_COLUMNS = BASE_COLUMNS + LAG_COLUMNS  # the 80 prepared columns

TARGET_PRICE = "fx_usdjpy"
TARGET_RETURN = "return_usdjpy"
SPREAD_COLUMN = "ir_usd_jpy"

# Feature set of the three-feature least-squares model.
FEATURES_A = ["return_usdjpy_lag1", "return_usdjpy_lag2", "return_usdjpy_lag3"]
# The nine return series used by the wider models (no nzdusd).
MODEL_RETURNS = [
    "return_usdjpy", "return_eurusd", "return_gbpusd", "return_audusd",
    "return_oil", "return_ir_jpy", "return_ir_usd", "return_stock_us",
    "return_stock_jp",
]
# 27 features: lags 1..3 of each of the nine.
FEATURES_B = [f"{c}_lag{k}" for c in MODEL_RETURNS for k in LAGS]
# 9 features: lag 1 of each of the nine.
FEATURES_C = [f"{c}_lag1" for c in MODEL_RETURNS]

# Scatter pairs studied on the scaled train frame: name -> (x, y).
PAIRS = {
    "spread_usdjpy": ("ir_usd_jpy", "return_usdjpy"),
    "aud_nzd": ("return_audusd", "return_nzdusd"),
    "oil_aud": ("return_oil", "return_audusd"),
}

MODELS = ["regression", "regression2", "lasso", "tree", "rf", "nn"]
STRATEGIES = ["base"] + MODELS

TEST_FRACTION_DENOMINATOR = 5  # the last ceil(n/5) rows are test
N_FOLDS = 5
SEED = 1024


@dataclass(frozen=True)
class StudyParams:
    """Parameters of one run of the study; defaults reproduce the study."""

    span_start: _dt.date = SPAN_START
    span_end: _dt.date = SPAN_END
    sma_short: int = 25
    sma_long: int = 250
    lasso_alpha: float = 0.02
    tree_max_depths: tuple = (10, 20, 30)
    tree_min_samples_splits: tuple = (3, 5, 10, 15, 20)
    forest_trees: int = 100
    mlp_activations: tuple = ("logistic", "tanh")
    mlp_hidden_layers: tuple = ((50, 100, 50), (100, 50, 50), (100, 50, 100))
    # From about 200 steps on, the networks only learn the train rows by heart and line searches start to fail.
    mlp_max_iter: int = 200
    mlp_tol: float = 1e-4
    tree_max_bins: int = 256
    cv_parallelism: int = 8
    lasso_penalties: tuple = (0.005, 0.01, 0.02, 0.05, 0.1)
    first_test_year: int = 2019  # of the study that is refitted year by year
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def key(self) -> str:
        """Stable text form used to name written stages."""
        parts = [
            self.span_start.isoformat(), self.span_end.isoformat(),
            self.sma_short, self.sma_long, self.lasso_alpha,
            self.tree_max_depths, self.tree_min_samples_splits,
            self.forest_trees, self.mlp_activations, self.mlp_hidden_layers,
            self.mlp_max_iter, self.mlp_tol, self.tree_max_bins,
        ]
        return repr(parts)
