"""Batched Newton fits against a direct NumPy solution of the same objective."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators.logistic import ModelSpec, c_grid, fit_many


def _numpy_fit(x, y, c, active):
    """Reference: plain Newton on 0.5|w|^2 + C * sum(log loss), intercept free."""
    n, k = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    mask = np.array([True] + active)
    w = np.zeros(k + 1)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(xa @ w)))
        g = c * xa.T @ (p - y)
        g[1:] += w[1:]
        h = c * (xa.T * (p * (1 - p))) @ xa
        h[1:, 1:] += np.eye(k)
        g[~mask] = 0
        h[~mask, :] = 0
        h[:, ~mask] = 0
        h[~mask, ~mask] = 1
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


@pytest.fixture(scope="module")
def made_up_rows():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)) * np.array([20.0, 1.0, 0.05])
    z = 0.03 * x[:, 0] - 0.8 * x[:, 1] + 5 * x[:, 2] + 0.2
    y = (rng.random(300) < 1 / (1 + np.exp(-z))).astype(int)
    return x, y


def test_fits_match_numpy_for_every_c_and_mask(spark, made_up_rows):
    x, y = made_up_rows
    specs = {0: ModelSpec(1e-3, [True, True, True]), 1: ModelSpec(10.0, [True, True, True]),
             2: ModelSpec(1.0, [True, False, True]), 3: ModelSpec(1e4, [True, True, True])}
    rows = [(float(a), float(b), float(c), int(t), [0, 1, 2, 3]) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, label int, models array<int>")
    got = fit_many(df, ["f0", "f1", "f2"], "label", "models", specs)
    for m, spec in specs.items():
        want = _numpy_fit(x, y, spec.c, spec.active)
        assert got[m].intercept == pytest.approx(want[0], abs=1e-6)
        assert np.allclose(got[m].weights, want[1:], atol=1e-6)
        assert got[m].rows == 300
    assert got[2].weights[1] == 0.0


def test_rows_train_only_their_models(spark, made_up_rows):
    x, y = made_up_rows
    rows = [(float(a), float(b), float(c), int(t), [0] if i % 2 else [1]) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, label int, models array<int>")
    got = fit_many(df, ["f0", "f1", "f2"], "label", "models", {0: ModelSpec(1.0, [True] * 3), 1: ModelSpec(1.0, [True] * 3)})
    odd = np.arange(300) % 2 == 1
    assert np.allclose(got[0].weights, _numpy_fit(x[odd], y[odd], 1.0, [True] * 3)[1:], atol=1e-6)
    assert got[0].rows == 150 and got[1].rows == 150


def test_c_grid_is_log_spaced():
    g = c_grid()
    assert len(g) == 10 and g[0] == pytest.approx(1e-4) and g[-1] == pytest.approx(1e4)
    assert g[1] == pytest.approx(10 ** (-4 + 8 / 9))


def test_matches_mllib_with_rescaled_penalty(spark, made_up_rows):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    x, y = made_up_rows
    c = 0.5
    rows = [(float(a), float(b), float(cc), int(t), [0]) for (a, b, cc), t in zip(x, y)]
    df = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, label int, models array<int>")
    ours = fit_many(df, ["f0", "f1", "f2"], "label", "models", {0: ModelSpec(c, [True] * 3)})[0]
    v = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="features").transform(df)
    lr = LogisticRegression(regParam=1 / (c * len(rows)), standardization=False, maxIter=1000, tol=1e-12,
                            labelCol="label").fit(v.withColumn("label", F.col("label").cast("double")))
    assert np.allclose(lr.coefficients.toArray(), ours.weights, atol=1e-4)
    assert lr.intercept == pytest.approx(ours.intercept, abs=1e-4)


def test_a_row_evaluates_each_experiment_once(spark):
    from pyspark.sql import functions as F
    from courtside.plans.training import with_model_numbers
    rows = spark.createDataFrame([(2010, 1), (2012, 3), (2015, 2)], "season int, fold int")
    numbered = with_model_numbers(rows, [F.col("season") < 2011, F.col("season") < 2013], n_cs=2, folds=3)
    got = {r.season: (sorted(r._train), sorted(r._eval)) for r in numbered.collect()}
    assert got == {2010: ([1, 2, 4, 5, 1001, 1002, 1004, 1005], [0, 3, 1000, 1003]), 2012: ([1000, 1001, 1003, 1004], [1002, 1005]), 2015: ([], [])}
    assert numbered._jdf.queryExecution().optimizedPlan().toString().count("< 2011") == 1
