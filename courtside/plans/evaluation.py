"""Holdout and backtest evaluation of fitted win models.

All metrics are aggregates over scored rows; only one-row or per-bin results
reach the Spark driver.  AUC uses MLlib's exact binary metrics (no binning), which
sort the scores across the cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.features import FEATURE_NAMES
from courtside.operators.logistic import score_column
from courtside.plans.training import Experiment, Selection, fit_experiments


def scored(rows: DataFrame, sel: Selection) -> DataFrame:
    """Rows with ``z`` (linear score), ``p`` and ``pred`` (z > 0) of a model."""
    z = score_column(sel.model.weights, sel.model.intercept, FEATURE_NAMES)
    s = rows.withColumn("z", z)
    return s.withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))) \
            .withColumn("pred", (F.col("z") > 0).cast("int"))


def classification_report(df: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Precision, recall, F1 and support per class, then micro, macro and weighted averages.

    One grouped count of (label, prediction) pairs feeds every figure; a zero
    denominator gives 0.
    """
    c = df.agg(*[F.count(F.when((F.col(label) == a) & (F.col(pred) == b), 1)).alias(f"n{a}{b}")
                 for a in (0, 1) for b in (0, 1)])

    def safe(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    rows = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"n{k}{k}"), F.col(f"n{o}{k}"), F.col(f"n{k}{o}")
        prec, rec = safe(tp, tp + fp), safe(tp, tp + fn)
        rows.append((str(k), prec, rec, safe(2 * prec * rec, prec + rec), (tp + fn)))
    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    acc = safe(F.col("n00") + F.col("n11"), total)
    rows.append(("micro avg", acc, acc, acc, total))
    mac = [(rows[0][i] + rows[1][i]) / 2 for i in (1, 2, 3)]
    rows.append(("macro avg", *mac, total))
    wt = [safe(rows[0][i] * rows[0][4] + rows[1][i] * rows[1][4], total) for i in (1, 2, 3)]
    rows.append(("weighted avg", *wt, total))
    structs = [F.struct(F.lit(n).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support")) for n, p, r, f, s in rows]
    return c.select(F.inline(F.array(*structs)))


def probability_scores(df: DataFrame, label: str = "label") -> DataFrame:
    """Accuracy, log loss, Brier score and exact ROC AUC of ``p`` against the label."""
    y = F.col(label).cast("double")
    eps = 1e-15
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    ll = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    base = df.agg(F.count(F.lit(1)).alias("rows"),
                  F.avg(((F.col("p") > 0.5).cast("int") == F.col(label)).cast("double")).alias("accuracy"),
                  F.avg(ll).alias("log_loss"),
                  F.avg((F.col("p") - y) * (F.col("p") - y)).alias("brier"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="_y", metricName="areaUnderROC", numBins=0)
    labelled = df.select(F.col("p"), y.alias("_y"))
    has_both = labelled.agg(F.countDistinct("_y")).first()[0] == 2
    auc = ev.evaluate(labelled) if has_both else None
    return base.select("rows", "accuracy", "log_loss", "brier", F.lit(auc).cast("double").alias("auc"))


def calibration_table(df: DataFrame, label: str = "label", bins: int = 10) -> DataFrame:
    """Mean predicted probability and observed win rate in equal-width bins of p."""
    b = F.least(F.lit(bins), F.floor(F.col("p") * bins).cast("int") + 1)
    return df.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_p"),
                                          F.avg(F.col(label).cast("double")).alias("win_rate"))


def rank_coefficients(spark, sel: Selection) -> DataFrame:
    """Feature weights by signed weight descending; ties keep model order."""
    order = sorted(range(len(FEATURE_NAMES)), key=lambda i: (-float(sel.model.weights[i]), i))
    data = [(r + 1, FEATURE_NAMES[i], float(sel.model.weights[i])) for r, i in enumerate(order)]
    return spark.createDataFrame(data, "rank int, term string, weight double")


def cv_grid_scores(spark, sel: Selection) -> DataFrame:
    data = [(float(c), int(f), int(n), None if a is None else float(a), c == sel.c) for c, f, n, a in sel.grid]
    return spark.createDataFrame(data, "c double, fold int, rows bigint, accuracy double, chosen boolean")


def feature_ablation(rows: DataFrame, cs: list[float] | None = None) -> DataFrame:
    """Refit without each feature in turn (one shared split) and score the holdout."""
    n = len(FEATURE_NAMES)
    exps = [Experiment("none", F.col("is_train"), [True] * n)]
    for i, name in enumerate(FEATURE_NAMES):
        exps.append(Experiment(name, F.col("is_train"), [j != i for j in range(n)]))
    sels = fit_experiments(rows, exps, cs)
    hold = rows.where(~F.col("is_train"))
    y = F.col("label").cast("double")
    eps = 1e-15
    parts = []
    for e, sel in sels.items():
        s = scored(hold, sel)
        p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
        parts.append(s.agg(F.lit(sel.name).alias("dropped"), F.lit(e).alias("_order"),
                           F.count(F.lit(1)).alias("holdout_rows"),
                           F.avg(((F.col("p") > 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"),
                           F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss")))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    base = out.where(F.col("dropped") == "none").select(F.col("accuracy").alias("_base"))
    return out.withColumn("_base", base.scalar()) \
        .select("dropped", "holdout_rows", "accuracy", "log_loss",
                (F.col("accuracy") - F.col("_base")).alias("delta_accuracy"))


def rolling_season_backtest(rows: DataFrame, cs: list[float] | None = None, min_prior: int = 3) -> DataFrame:
    """For each season with three earlier seasons of rows: fit on all earlier rows, score it.

    Every season's model selection runs in the same fitting passes.
    """
    spark = rows.sparkSession
    seasons = sorted(r[0] for r in rows.select("season").distinct().collect())
    targets = [s for s in seasons if len([p for p in seasons if p < s]) >= min_prior]
    exps = [Experiment(s, F.col("season") < s, [True] * len(FEATURE_NAMES)) for s in targets]
    if not exps:
        return spark.createDataFrame([], "season int, train_rows bigint, test_rows bigint, c double, "
                                         "accuracy double, log_loss double")
    sels = fit_experiments(rows, exps, cs)
    y = F.col("label").cast("double")
    eps = 1e-15
    parts = []
    for e, sel in sels.items():
        s = scored(rows.where(F.col("season") == sel.name), sel)
        p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
        parts.append(s.agg(F.lit(int(sel.name)).alias("season"), F.lit(int(sel.model.rows)).cast("long").alias("train_rows"),
                           F.count(F.lit(1)).alias("test_rows"), F.lit(float(sel.c)).alias("c"),
                           F.avg(((F.col("p") > 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"),
                           F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss")))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out


def model_weight_stability(spark, sel: Selection) -> DataFrame:
    """Per feature: the refit weight against the chosen C's three fold fits.

    A weight whose fold fits disagree in sign, or spread widely around the
    refit, carries little signal; one that is stable across folds does.
    """
    folds = np.array([m.weights for m in (sel.fold_models or [])]) if sel.fold_models else np.zeros((0, len(FEATURE_NAMES)))
    data = []
    for i, name in enumerate(FEATURE_NAMES):
        w = float(sel.model.weights[i])
        col = folds[:, i] if len(folds) else np.array([])
        agree = bool(np.all(np.sign(col) == np.sign(w))) if len(col) else None
        data.append((i + 1, name, w, float(col.mean()) if len(col) else None,
                     float(col.std(ddof=1)) if len(col) > 1 else None,
                     float(col.min()) if len(col) else None, float(col.max()) if len(col) else None, agree))
    return spark.createDataFrame(data, "position int, term string, weight double, fold_mean double, "
                                       "fold_stddev double, fold_min double, fold_max double, sign_agrees boolean")
