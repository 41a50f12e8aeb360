"""L2-regularised logistic regression for many models in one pass per iteration.

Objective per model: ``0.5 * |w|^2 + C * sum(weight * log loss)``, intercept not
penalised, features unscaled.  Cross-validation, feature ablation and
season-by-season backtests need tens to hundreds of such fits on the same
rows.  Rather than one optimiser run (and one Spark job per iteration) per
fit, every model advances together: each Newton iteration is **one** pass.  A
batch of rows becomes one feature matrix; its product with the matrix of all
models' weights gives every model's scores at once, and a mask says which rows
train which model.  Only each model's loss, gradient and Hessian sums (2 + 12 +
78 numbers) reach the Spark driver, which solves a 12 x 12 system per model.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Ship this module's code with the per-partition function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows scored by all models at a time.
ROWS = 2000


class UnfinishedFit(RuntimeError):
    """A model's weights still moved after the last allowed iteration."""


@dataclass
class ModelSpec:
    """One fit: regularisation strength ``c``, the features it may use, and whether rows count by their weight."""
    c: float
    active: list[bool]
    weighted: bool = False


@dataclass
class FittedModel:
    c: float
    weights: np.ndarray  # length = number of features; zero for inactive ones
    intercept: float
    rows: int
    iterations: int
    objective: float


def c_grid(n: int = 10, low: float = -4.0, high: float = 4.0) -> list[float]:
    """``n`` values log-spaced from ``10**low`` to ``10**high``, ends included."""
    return [10.0 ** (low + (high - low) * i / (n - 1)) for i in range(n)]


def newton_sums(x: np.ndarray, y: np.ndarray, z: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Per model: rows, loss, gradient and the upper half of the Hessian."""
    one, two = np.triu_indices(x.shape[1])
    p = 1.0 / (1.0 + np.exp(-np.clip(z, -700, 700)))
    loss = np.maximum(z, 0.0) + np.log1p(np.exp(-np.abs(z))) - y * z
    return np.vstack([(share > 0).sum(axis=0), (share * loss).sum(axis=0), x.T @ (share * (p - y)), (x[:, one] * x[:, two]).T @ (share * p * (1.0 - p))])


def hits(x: np.ndarray, y: np.ndarray, z: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Per model: rows, weight of the rows called right, weight of all rows."""
    return np.vstack([(share > 0).sum(axis=0), (share * ((z > 0) == (y > 0))).sum(axis=0), share.sum(axis=0)])


def sums_by_model(rows: DataFrame, features: list[str], label: str, models_col: str, points: dict[int, np.ndarray],
                  sums: Callable[..., np.ndarray], weight_col: str | None = None, weighted: set[int] = frozenset()) -> dict[int, np.ndarray]:
    """One pass over the rows: per model id in ``points``, the ``sums`` over the rows that list it in ``models_col``.

    ``reduceByKey`` adds the partitions' sums with map-side combining, so only
    one short vector per model reaches the Spark driver whatever the row count.
    """
    ids = np.array(sorted(points))
    weights = np.stack([points[m] for m in ids.tolist()], axis=1)
    by_weight = np.isin(ids, list(weighted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                columns = [c.to_numpy(zero_copy_only=False).astype(float) for c in part.columns[1:]]
                x = np.column_stack([np.ones(len(part)), *columns[:len(features)]])
                y = columns[len(features)][:, None]
                models = part.column(0)
                row = np.repeat(np.arange(len(part)), np.diff(models.offsets.to_numpy()))
                model = models.flatten().to_numpy(zero_copy_only=False)
                place = np.minimum(np.searchsorted(ids, model), len(ids) - 1)
                running = ids[place] == model
                share = np.zeros((len(part), len(ids)))
                share[row[running], place[running]] = 1.0
                if by_weight.any():
                    share[:, by_weight] *= columns[-1][:, None]
                total = total + sums(x, y, x @ weights, share)
        if isinstance(total, np.ndarray):
            seen = total[0] > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[seen], pa.int32()), pa.array(list(total.T[seen]), pa.list_(pa.float64()))], ["_mid", "_sums"])

    extra = [weight_col] if by_weight.any() else []
    parts = rows.select(models_col, *features, label, *extra).mapInArrow(run, "_mid int, _sums array<double>")
    return dict(parts.rdd.map(lambda r: (r[0], np.array(r[1]))).reduceByKey(lambda a, b: a + b).collect())


def accuracies(rows: DataFrame, features: list[str], label: str, models_col: str, fitted: dict[int, FittedModel],
               weight_col: str | None = None, weighted: set[int] = frozenset()) -> dict[int, tuple[int, float]]:
    """Per model: how many rows list it in ``models_col``, and the share it calls right (by weight for ``weighted`` ones)."""
    points = {m: np.concatenate([[f.intercept], f.weights]) for m, f in fitted.items()}
    sums = sums_by_model(rows, features, label, models_col, points, hits, weight_col, weighted)
    return {m: (round(n), right / total) for m, (n, right, total) in sums.items()}


def fit_many(rows: DataFrame, features: list[str], label: str, models_col: str,
             specs: dict[int, ModelSpec], max_iter: int = 100, tol: float = 1e-10,
             init: dict[int, np.ndarray] | None = None, weight_col: str | None = None) -> dict[int, FittedModel]:
    """Fit every model in ``specs`` on the rows listing its id in ``models_col``.

    Damped Newton: a full step is taken when it lowers the objective,
    otherwise the step is halved from the last accepted point.  A model stops
    when its step is below ``tol`` relative to its weights, or can no longer lower
    the objective.  Rows should be
    cached or checkpointed by the caller; each iteration reads them once for
    all models still running.  ``init`` gives starting points (intercept
    first) by model id.  For models with ``weighted`` set, a row counts as often
    as ``weight_col`` says.  Raises :class:`UnfinishedFit` if a model needs more
    than ``max_iter`` passes.
    """
    k = len(features)
    init = init or {}
    state = {m: np.array(init[m], dtype=float) if m in init else np.zeros(k + 1) for m in specs}
    best = {m: (math.inf, np.zeros(k + 1), None) for m in specs}  # objective, point, step
    alpha = {m: 1.0 for m in specs}
    iters = {m: 0 for m in specs}
    done: dict[int, FittedModel] = {}
    for _ in range(max_iter):
        running = {m: state[m] for m in specs if m not in done}
        if not running:
            break
        sums = sums_by_model(rows, features, label, models_col, running, newton_sums, weight_col, {m for m in running if specs[m].weighted})
        for m, point in running.items():
            spec = specs[m]
            iters[m] += 1
            if m not in sums:  # no training rows
                done[m] = FittedModel(spec.c, np.zeros(k), 0.0, 0, iters[m], 0.0)
                continue
            n, loss, g = int(sums[m][0]), float(sums[m][1]), sums[m][2:k + 3]
            h = np.zeros((k + 1, k + 1))
            h[np.triu_indices(k + 1)] = sums[m][k + 3:]
            h += np.triu(h, 1).T
            mask = np.array([True] + list(spec.active))
            obj = 0.5 * float(point[1:] @ point[1:]) + spec.c * loss
            prev_obj, prev_point, prev_step = best[m]
            if obj > prev_obj + 1e-12 * max(1.0, abs(prev_obj)) and prev_step is not None:
                alpha[m] /= 2.0
                if alpha[m] < 1e-12:
                    done[m] = _finish(spec, prev_point, n, iters[m], prev_obj, k)
                    continue
                state[m] = prev_point - alpha[m] * prev_step
                continue
            grad = spec.c * g
            grad[1:] += point[1:]
            hess = spec.c * h
            hess[1:, 1:] += np.eye(k)
            grad[~mask] = 0.0
            hess[~mask, :] = 0.0
            hess[:, ~mask] = 0.0
            hess[~mask, ~mask] = 1.0
            try:
                step = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            best[m] = (obj, point.copy(), step)
            alpha[m] = 1.0
            # a step that can't lower the objective by more than its rounding error is the last one, too
            if np.max(np.abs(step)) <= tol * max(1.0, float(np.max(np.abs(point)))) or grad @ step <= 1e-12 * max(1.0, obj):
                final = point - step
                done[m] = _finish(spec, final, n, iters[m], obj, k)
                continue
            state[m] = point - step
    if left := [m for m in specs if m not in done]:
        raise UnfinishedFit(f"models {left} still move after {max_iter} iterations")
    return done


def _finish(spec: ModelSpec, point: np.ndarray, n: int, iters: int, obj: float, k: int) -> FittedModel:
    w = point[1:].copy()
    w[~np.array(spec.active)] = 0.0
    return FittedModel(spec.c, w, float(point[0]), int(n), iters, float(obj))


def score_column(weights: np.ndarray | list[float], intercept: float, features: list[str]) -> Column:
    """Linear score ``b + w . x`` as a column expression."""
    z = F.lit(float(intercept))
    for w, c in zip(weights, features):
        z = z + F.lit(float(w)) * F.col(c).cast("double")
    return z
