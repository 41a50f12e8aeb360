"""Pairwise difference features: team side's value minus opponent side's.

The model scores eleven differences.  This module names them once, with the
value column each is taken from, so training rows, bracket slots and weight
vectors all agree on the order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model feature names in model order, the side value they difference, and its type.
FEATURES = [
    ("RPI", "rpi", "int"),
    ("Seed", "seed", "int"),
    ("Luck", "luck", "double"),
    ("Rank", "rank", "int"),
    ("AdjO", "adj_o", "double"),
    ("AdjD", "adj_d", "double"),
    ("AdjT", "adj_t", "double"),
    ("OppO", "opp_o", "double"),
    ("OppD", "opp_d", "double"),
    ("NCSOSAdjEM", "ncsos_adj_em", "double"),
    ("SagPred", "predictor", "double"),
]
FEATURE_NAMES = [f for f, _, _ in FEATURES]
FEATURE_COLUMNS = [f"f_{v}" for _, v, _ in FEATURES]
A_VALUES = ["rank", "luck", "adj_o", "adj_d", "adj_t", "opp_o", "opp_d", "ncsos_adj_em"]
B_VALUES = ["predictor"]
ENTRANT_VALUES = ["seed", "rpi"]


def linear_score(weights: dict[str, float], intercept: float) -> Column:
    """``b + sum(w * f)`` over the feature columns, weights by model name."""
    z = F.lit(float(intercept))
    for (name, v, _) in FEATURES:
        z = z + F.lit(float(weights.get(name, 0.0))) * F.col(f"f_{v}").cast("double")
    return z


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
