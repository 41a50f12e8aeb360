"""Other uses of the win model: replays of past brackets, upset picks, and upsets oversampled in training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.features import FEATURE_NAMES
from courtside.plans import brackets as B
from courtside.plans import training as TR
from courtside.plans.evaluation import scored
from courtside.plans.progress import live_bracket_progress
from courtside.session import cut_lineage

SLOT = [*B.BRACKET, "round_name", "matchup_id"]
#: Seed pairings left out of the upset model, better seed first.
LOPSIDED = [(1, 16), (2, 15), (3, 14), (4, 13)]
#: The better power rank always wins, the opponent side of equal ones.
BETTER_RANK = {"RPI": -1.0}


def models_by_season(rows: DataFrame, seasons: list[int], min_prior: int = 3) -> DataFrame:
    """(season, weights, intercept): for each season a model fitted on earlier ones only, all in the same passes.

    ``rows`` come from ``training_rows`` without a target season.  Seasons with
    fewer than ``min_prior`` earlier seasons of rows have no model.
    """
    known = [r.season for r in rows.select("season").distinct().collect()]
    fitted = [s for s in sorted(seasons) if sum(k < s for k in known) >= min_prior]
    models = TR.fit_experiments(rows, [TR.Experiment(s, F.col("is_train") & (F.col("season") < s)) for s in fitted]) if fitted else {}
    return rows.sparkSession.createDataFrame([(int(m.name), m.model.weights.tolist(), m.model.intercept) for m in models.values()],
                                             "season int, weights array<double>, intercept double")


def replay_past_brackets(rows: DataFrame, log: DataFrame, matchups: DataFrame, entrants: DataFrame, ratings_a: DataFrame,
                         ratings_b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every bracket played out with the model of its own season; returns (hits per round, predicted slots)."""
    models = cut_lineage(models_by_season(rows, [r.season for r in matchups.select("season").distinct().collect()]))
    matchups = matchups.join(models.select("season"), "season", "left_semi")
    played = cut_lineage(B.resolve(matchups, entrants, ratings_a, ratings_b, models)[0])
    ranked = B.resolve(matchups, entrants, ratings_a, ratings_b, BETTER_RANK, 0.0)[0]
    actual = live_bracket_progress(matchups, log).where("winner is not null").select(*SLOT, F.col("winner").alias("actual"))
    slots = (played.select(*SLOT, F.col("winner").alias("by_model")).join(ranked.select(*SLOT, F.col("winner").alias("by_rank")), SLOT)
             .join(actual, SLOT, "left"))
    started = actual.select(*B.BRACKET).distinct()
    hits = slots.join(started, B.BRACKET, "left_semi").groupBy(*B.BRACKET, "round_name").agg(
        F.count("*").alias("slots"), F.count("actual").alias("with_result"), F.count_if(F.col("by_model") == F.col("actual")).alias("model_right"),
        F.count_if(F.col("by_rank") == F.col("actual")).alias("rank_right"))
    return hits, played


def is_lopsided(a: str, b: str) -> Column:
    pairs = [F.struct(F.lit(x).alias("a"), F.lit(y).alias("b")) for x, y in LOPSIDED]
    seeds = F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    return F.col(a).isNotNull() & F.col(b).isNotNull() & seeds.isin(*pairs)


def upset_picks(games: DataFrame, target: int, matchups: DataFrame, entrants: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame) -> DataFrame:
    """The target season's first-round slots that are not lopsided, with each underdog's chance by a model trained without such games."""
    rows = cut_lineage(TR.training_rows(games.where(~is_lopsided("seed", "opponent_seed")), target))
    weights, intercept = TR.model_dict(TR.fit_win_model(rows))
    of_target = matchups.where(F.col("season") == target)
    slots = B.matchup_features(of_target, entrants, ratings_a, ratings_b).where("complete").dropna(subset=B.FEATURE_COLUMNS)
    seeds = entrants.groupBy(*B.BRACKET, "team").agg(F.any_value("seed").alias("_seed"))
    slots = B.score(slots, weights, intercept)
    for side, seed in (("team", "_team_seed"), ("opponent", "_opponent_seed")):
        slots = slots.join(seeds.withColumnsRenamed({"team": side, "_seed": seed}), [*B.BRACKET, side])
    slots = slots.where(~is_lopsided("_team_seed", "_opponent_seed") & (F.col("_team_seed") != F.col("_opponent_seed")))
    team_is_under = F.col("_team_seed") > F.col("_opponent_seed")
    underdog = F.when(team_is_under, F.col("team")).otherwise(F.col("opponent"))
    return slots.select(
        "division", "season", "matchup_id", F.when(team_is_under, F.col("opponent")).otherwise(F.col("team")).alias("favorite"), underdog.alias("underdog"),
        F.least("_team_seed", "_opponent_seed").alias("favorite_seed"), F.greatest("_team_seed", "_opponent_seed").alias("underdog_seed"),
        F.when(team_is_under, F.col("p")).otherwise(1 - F.col("p")).alias("upset_p"), (F.col("winner") == underdog).alias("pick"))


def with_upset_weight(rows: DataFrame) -> DataFrame:
    """Add ``upset`` (the larger seed number won) and ``weight``: in the training split, upsets weigh as much in total as other games."""
    upset = F.when(F.col("label") == 1, F.col("Seed") > 0).otherwise(F.col("Seed") < 0)
    rows = cut_lineage(rows.withColumn("upset", upset))
    upsets, others = rows.where("is_train").agg(F.count_if("upset"), F.count_if(~F.col("upset"))).first()
    return rows.withColumn("weight", F.when(F.col("upset") & F.lit(bool(upsets and others)), F.lit(others / max(upsets, 1))).otherwise(1.0))


def upset_oversampling(rows: DataFrame) -> DataFrame:
    """The plain model and one with upsets oversampled, both on the same holdout.

    Rows get a weight in the fit instead of being copied, so none of the holdout
    can slip into the training split.
    """
    rows = with_upset_weight(rows)
    models = TR.fit_experiments(rows, [TR.Experiment("plain", F.col("is_train")), TR.Experiment("oversampled", F.col("is_train"), weighted=True)])
    y, eps = F.col("label").cast("double"), 1e-15
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    # the model picks the side with the larger seed number
    called = ((F.col("p") > 0.5) & (F.col("Seed") > 0)) | ((F.col("p") <= 0.5) & (F.col("Seed") < 0))
    hold = rows.where(~F.col("is_train")).select("label", "upset", *FEATURE_NAMES)
    results = [scored(hold, m).agg(
        F.lit(m.name).alias("model"), F.count("*").alias("games"), F.count_if("upset").alias("upsets"),
        F.avg(((F.col("p") > 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"), F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.count_if(called).alias("called"), F.count_if(called & F.col("upset")).alias("called_right")) for m in models.values()]
    return results[0].unionByName(results[1])
