"""Training table, name audit, and the cross-validated win model.

``build_model_games``: past bracket games, one row per contest key (a seeded
random pick, reproducible on any partitioning), with both sides' ratings from
both publishers attached by exact name and season.

Model: logistic regression on eleven team-minus-opponent differences,
``0.5|w|^2 + C * sum(log loss)``, features unscaled, C from a log-spaced grid
chosen by 3-fold cross-validated accuracy (smallest C on ties), then refit on
the whole training split.  Splits and folds are seeded hashes of the contest
key with different salts, so they are independent of each other and of the
per-key sampling, and never depend on partitioning.

Every candidate of every experiment (C grid x folds, feature-ablation
variants, backtest seasons) is fitted together by
:func:`courtside.operators.logistic.fit_many`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.names import with_match_key
from courtside.operators.features import A_VALUES, B_VALUES, FEATURE_NAMES, FEATURES
from courtside.operators.gamelog import KEY, current_log, one_row_per_key, seeded_draw, with_contest_key
from courtside.operators.logistic import FittedModel, ModelSpec, accuracies, c_grid, fit_many
from courtside.session import cut_lineage

GAME_COLUMNS = ["season", "game_date", "winner", "rows_in_key", "entry_id", "division", "team", "opponent", "wins",
                "seed", "opponent_seed", "rpi", "opponent_rpi"]
SIDE_COLUMNS = ["rank", "luck", "adj_o", "adj_d", "adj_t", "opp_o", "opp_d", "ncsos_adj_em", "predictor"]
MODEL_GAMES_COLUMNS = GAME_COLUMNS + [f"team_{c}" for c in SIDE_COLUMNS] + [f"opp_{c}" for c in SIDE_COLUMNS]
FIRST_SEASON_AFTER = 2002
DEFAULT_SEED = 42


def bracket_games(log: DataFrame) -> DataFrame:
    """Current bracket rows after 2002 with a result, each with its contest key."""
    cur = current_log(log, columns=GAME_COLUMNS[4:] + ["season", "game_date", "round_name"])
    return with_contest_key(cur).where(F.col("round_name").isNotNull() & F.col("wins").isNotNull()
                                       & (F.col("season") > FIRST_SEASON_AFTER))


def build_model_games(log: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame, seed: int = DEFAULT_SEED,
                      ignore_case: bool = False) -> DataFrame:
    """Training table: one sampled row per past bracket game, both sides' ratings.

    The season filter is applied before sampling (Catalyst cannot push it
    through the per-key aggregate on its own).  Ratings joins are left joins
    on (season, name): a missing rating leaves nulls, and a name with several
    rating rows yields one row per match, as an SQL join would.  With
    ``ignore_case``, names match regardless of case and spaces at their end.
    """
    games = one_row_per_key(bracket_games(log), KEY, pick="random", seed=seed)
    return attach_ratings(games, ratings_a, ratings_b, ignore_case).select(*MODEL_GAMES_COLUMNS)


def attach_ratings(games: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame, ignore_case: bool = False, as_of: str | None = None) -> DataFrame:
    """Add both sides' ratings of both publishers to games, by left joins on season and name.

    With ``as_of``, a column of ``games``, only ratings count whose array column
    ``in_use`` holds its value.
    """
    for name, key in (("team", "_team"), ("opponent", "_opponent")):
        games = with_match_key(games, name, key, ignore_case)
    in_use = [] if as_of is None else ["in_use"]
    a = with_match_key(ratings_a, "team", "_name", ignore_case).select("season", "_name", *in_use, *A_VALUES)
    b = with_match_key(ratings_b, "team", "_name", ignore_case).select("season", "_name", *in_use, *B_VALUES)

    j = games
    for df, prefix, name_col, cols in [(a, "team", "_team", A_VALUES), (a, "opp", "_opponent", A_VALUES),
                                       (b, "team", "_team", B_VALUES), (b, "opp", "_opponent", B_VALUES)]:
        s = df.select(F.col("season").alias("_season"), "_name", *in_use, *[F.col(c).alias(f"{prefix}_{c}") for c in cols])
        same = (F.col("season") == F.col("_season")) & (F.col(name_col) == F.col("_name"))
        if as_of is not None:
            same = same & F.array_contains("in_use", F.col(as_of))
        j = j.join(s, same, "left").drop("_season", "_name", "in_use")
    return j.drop("_team", "_opponent")


def bracket_names(log: DataFrame) -> DataFrame:
    """(season, name, games) of every side of past bracket games, with or without a result."""
    cur = current_log(log, columns=["season", "team", "opponent", "round_name"]).where(
        F.col("round_name").isNotNull() & (F.col("season") > FIRST_SEASON_AFTER))
    return (cur.select("season", F.explode(F.array_distinct(F.array("team", "opponent"))).alias("name"))
            .groupBy("season", "name").agg(F.count(F.lit(1)).alias("games")))


def audit_unmatched_names(log: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame, ignore_case: bool = False) -> DataFrame:
    """(season, name) in past bracket games lacking a rating from a publisher."""
    names = with_match_key(bracket_names(log), "name", "_key", ignore_case)

    def rated(ratings: DataFrame, flag: str) -> DataFrame:
        return with_match_key(ratings, "team", "_key", ignore_case).select("season", "_key").distinct().withColumn(flag, F.lit(True))

    j = names.join(rated(ratings_a, "_a"), ["season", "_key"], "left").join(rated(ratings_b, "_b"), ["season", "_key"], "left")
    out = j.select("season", "name", F.col("_a").isNull().alias("missing_a"), F.col("_b").isNull().alias("missing_b"),
                   "games")
    return out.where(F.col("missing_a") | F.col("missing_b"))


def audit_summary(model_games: DataFrame, unmatched: DataFrame) -> DataFrame:
    """One-row pass/fail verdict on name matching; never stops the job."""
    games = model_games.select(*KEY).distinct().agg(F.count(F.lit(1)).alias("games"))
    u = unmatched.agg(F.count(F.lit(1)).alias("unmatched_names"),
                      F.count(F.when(F.col("missing_a"), 1)).alias("unmatched_a"),
                      F.count(F.when(F.col("missing_b"), 1)).alias("unmatched_b"))
    return u.select(games.select("games").scalar().alias("games"), "unmatched_names", "unmatched_a", "unmatched_b",
                 F.when(F.col("unmatched_names") == 0, "pass").otherwise("fail").alias("status"))


# ---------------------------------------------------------------- features and split

def feature_frame(model_games: DataFrame, *keep: str) -> DataFrame:
    """Contest key, label and the eleven differences, as doubles, in model order; columns in ``keep`` stay."""
    diffs = {
        "RPI": F.col("rpi") - F.col("opponent_rpi"),
        "Seed": F.col("seed") - F.col("opponent_seed"),
    }
    for name, v, _ in FEATURES:
        if name not in diffs:
            diffs[name] = F.col(f"team_{v}") - F.col(f"opp_{v}")
    return model_games.select(*KEY, "division", *keep, F.col("wins").alias("label"),
                              *[diffs[n].cast("double").alias(n) for n in FEATURE_NAMES])


def training_rows(model_games: DataFrame, target_season: int | None, seed: int = DEFAULT_SEED,
                  train_share: float = 0.75, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows before the target season with every feature present, with split and fold."""
    f = feature_frame(model_games, *keep)
    if target_season is not None:
        f = f.where(F.col("season") < target_season)
    f = f.dropna(subset=FEATURE_NAMES)
    f = f.withColumn("is_train", seeded_draw(seed, "split", *KEY) <= train_share)
    return f.withColumn("fold", (F.floor(seeded_draw(seed, "fold", *KEY) * 3) + 1).cast("int"))


def split_train_test(model_games: DataFrame, target_season: int | None, seed: int = DEFAULT_SEED) -> DataFrame:
    return training_rows(model_games, target_season, seed).select(*KEY, "is_train")


# ---------------------------------------------------------------- cross-validated fits

@dataclass
class Experiment:
    """One model selection: the rows it trains on, the features it uses, and whether rows count by ``weight``."""
    name: object
    where: object  # Column selecting the experiment's training rows
    active: list[bool] = field(default_factory=lambda: [True] * len(FEATURE_NAMES))
    weighted: bool = False


@dataclass
class Selection:
    name: object
    c: float
    model: FittedModel
    grid: list[tuple[float, int, int, float]]  # (c, fold, rows, accuracy)
    fold_models: list[FittedModel] | None = None  # the chosen C's fold fits


def numbers_where(conditions: list[Column]) -> Column:
    """Array of the positions, from 0, of the conditions that hold."""
    return F.filter(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(conditions)]), lambda x: x.isNotNull())


def with_model_numbers(rows: DataFrame, conditions: list[Column], n_cs: int, folds: int) -> DataFrame:
    """Add ``_train`` and ``_eval``: the models that a row trains, and those that it tests.

    The experiments a row belongs to are found first and their models counted
    from them, so that a row evaluates one condition per experiment, not per model.
    """
    numbers = F.sequence(F.lit(0), F.lit(n_cs * folds - 1))

    def models(of_fold: Callable[[Column], Column]) -> Column:
        return F.flatten(F.transform("_experiments", lambda e: F.transform(F.filter(numbers, lambda i: of_fold(i % folds + 1)), lambda i: e * 1000 + i)))

    return (rows.withColumn("_experiments", numbers_where(conditions))
            .withColumn("_train", models(lambda f: f != F.col("fold"))).withColumn("_eval", models(lambda f: f == F.col("fold"))).drop("_experiments"))


def select_and_fit(rows: DataFrame, experiments: list[Experiment], cs: list[float] | None = None,
                   folds: int = 3) -> dict[object, Selection]:
    """Cross-validate C for every experiment at once, then refit each on all its rows.

    Models are numbered ``e * 1000 + ci * folds + (f - 1)``; a row trains the
    (e, c, f) models of every fold f other than its own.  Accuracy of model
    (e, c, f) is measured on the rows of fold f.
    """
    cs = c_grid() if cs is None else cs
    specs = {}
    for e, exp in enumerate(experiments):
        for ci, c in enumerate(cs):
            for f in range(1, folds + 1):
                specs[e * 1000 + ci * folds + (f - 1)] = ModelSpec(c, exp.active, exp.weighted)
    # the fitting loop plans one small job per iteration: start it from a
    # checkpoint, not from the long lineage that built the rows
    weight = ["weight"] if any(exp.weighted for exp in experiments) else []
    rows = with_model_numbers(rows, [exp.where for exp in experiments], len(cs), folds)
    rows = cut_lineage(rows.select(*FEATURE_NAMES, "label", "fold", *weight, "_train", "_eval"))
    fitted = fit_many(rows, FEATURE_NAMES, "label", "_train", specs, weight_col="weight")
    accs = accuracies(rows, FEATURE_NAMES, "label", "_eval", fitted, "weight", {m for m, spec in specs.items() if spec.weighted})
    chosen, grids = {}, {}
    for e, exp in enumerate(experiments):
        grid, best = [], None
        for ci, c in enumerate(cs):
            scores = []
            for f in range(1, folds + 1):
                n, a = accs.get(e * 1000 + ci * folds + (f - 1), (0, None))
                grid.append((c, f, n, a))
                scores.append(a if a is not None else 0.0)
            mean = sum(scores) / folds
            if best is None or mean > best[1]:
                best = (c, mean)
        chosen[e] = best[0]
        grids[e] = grid
    refit_specs = {e: ModelSpec(chosen[e], exp.active, exp.weighted) for e, exp in enumerate(experiments)}
    all_ids = numbers_where([exp.where for exp in experiments])
    # warm start for each refit: the mean of its chosen C's fold models
    init, fold_models = {}, {}
    for e in range(len(experiments)):
        ci = cs.index(chosen[e])
        fold_models[e] = [fitted[e * 1000 + ci * folds + f] for f in range(folds)]
        pts = [np.concatenate([[m.intercept], m.weights]) for m in fold_models[e] if m.rows > 0]
        if pts:
            init[e] = np.mean(pts, axis=0)
    return {"_specs": refit_specs, "_ids": all_ids, "_chosen": chosen, "_grids": grids, "_init": init,
            "_folds": fold_models}


def fit_experiments(rows: DataFrame, experiments: list[Experiment], cs: list[float] | None = None,
                    folds: int = 3) -> dict[int, Selection]:
    """Select C by cross-validation and refit, for every experiment."""
    sel = select_and_fit(rows, experiments, cs, folds)
    weight = ["weight"] if any(exp.weighted for exp in experiments) else []
    r = cut_lineage(rows.select(*FEATURE_NAMES, "label", *weight,
                                sel["_ids"].alias("_train")))
    fitted = fit_many(r, FEATURE_NAMES, "label", "_train", sel["_specs"], init=sel["_init"], weight_col="weight")
    return {e: Selection(experiments[e].name, sel["_chosen"][e], fitted[e], sel["_grids"][e], sel["_folds"][e])
            for e in range(len(experiments))}


def fit_win_model(rows: DataFrame, cs: list[float] | None = None) -> Selection:
    """The model of ``train_win_model``: training split, all features."""
    exp = Experiment("all", F.col("is_train"))
    return fit_experiments(rows, [exp], cs)[0]


def weights_frame(spark, sel: Selection) -> DataFrame:
    m = sel.model
    data = [(n, i + 1, float(w), float(sel.c)) for i, (n, w) in enumerate(zip(FEATURE_NAMES, m.weights))]
    data.append(("intercept", len(FEATURE_NAMES) + 1, float(m.intercept), float(sel.c)))
    return spark.createDataFrame(data, "term string, position int, weight double, c double")


def model_dict(sel: Selection) -> tuple[dict[str, float], float]:
    return {n: float(w) for n, w in zip(FEATURE_NAMES, sel.model.weights)}, float(sel.model.intercept)
