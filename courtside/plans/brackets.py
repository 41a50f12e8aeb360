"""Knockout brackets: features per slot, scoring, advancing winners, resolving.

A bracket is the set of ``bracket_matchups`` rows of one (division, season).
Its rounds are ordered by falling slot count; the winner of slot ``m`` enters
slot ``(m + 1) div 2`` of the next round, as the team side when ``m`` is odd.
Every bracket is resolved at once: the Spark driver loops over round numbers (at
most log2 of the largest bracket), never over brackets or rows, and each
round's state is checkpointed to cut the lineage.

A side's values come from its entrants row (same division, season, name) and
its source A and source B rating rows (same season, name).  A side is
*complete* when it matches exactly one row in each of the three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.operators.features import (A_VALUES, B_VALUES, ENTRANT_VALUES, FEATURE_COLUMNS, FEATURES,
                                          linear_score, sigmoid)
from courtside.session import cut_lineage

BRACKET = ["division", "season"]

# Default weight vector and intercept for scoring brackets without a fitted
# model: a plain "better rating and better seed wins" prior.
DEFAULT_WEIGHTS = {
    "RPI": -0.02, "Seed": -0.1, "Luck": 1.0, "Rank": -0.01, "AdjO": 0.05, "AdjD": -0.05,
    "AdjT": 0.0, "OppO": 0.02, "OppD": -0.02, "NCSOSAdjEM": 0.01, "SagPred": 0.1,
}
DEFAULT_INTERCEPT = 0.1


def with_round_numbers(matchups: DataFrame) -> DataFrame:
    """Add ``round_no`` (1 = most slots) and ``round_slots`` to every slot row.

    The window runs over one row per (bracket, round), so it stays tiny.
    """
    rounds = matchups.groupBy(*BRACKET, "round_name").agg(F.count(F.lit(1)).alias("round_slots"))
    w = Window.partitionBy(*BRACKET).orderBy(F.desc("round_slots"), "round_name")
    rounds = rounds.withColumn("round_no", F.dense_rank().over(w))
    return matchups.join(rounds, [*BRACKET, "round_name"])


def side_values(entrants: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame, names: DataFrame) -> DataFrame:
    """Values for each (division, season, name) in ``names``.

    Each input is first reduced to one row per key with its match count, so a
    name matching several rows is detected (``*_n`` > 1) instead of
    multiplying slots.  Values of an input are null unless it matched exactly
    one row.
    """
    def one(df, keys, cols, tag):
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{tag}_n"),
                                  *[F.first(c).alias(c) for c in cols])
        return g.select(*keys, f"{tag}_n", *[F.when(F.col(f"{tag}_n") == 1, F.col(c)).alias(c) for c in cols])

    e = one(entrants.withColumnRenamed("team", "name"), ["division", "season", "name"], ENTRANT_VALUES, "e")
    a = one(ratings_a.withColumnRenamed("team", "name"), ["season", "name"], A_VALUES, "a")
    b = one(ratings_b.withColumnRenamed("team", "name"), ["season", "name"], B_VALUES, "b")
    s = (names.join(e, ["division", "season", "name"], "left")
         .join(a, ["season", "name"], "left")
         .join(b, ["season", "name"], "left"))
    complete = ((F.coalesce("e_n", F.lit(0)) == 1) & (F.coalesce("a_n", F.lit(0)) == 1)
                & (F.coalesce("b_n", F.lit(0)) == 1))
    return s.select("division", "season", "name", complete.alias("complete"),
                    *[F.col(v) for _, v, _ in FEATURES])


def first_round_names(slots: DataFrame) -> DataFrame:
    r1 = slots.where(F.col("round_no") == 1)
    return (r1.select(*BRACKET, F.explode(F.array("team", "opponent")).alias("name"))
            .where(F.col("name").isNotNull()).distinct())


def attach_sides(slots: DataFrame, values: DataFrame) -> DataFrame:
    """Join side values for team (``t_``) and opponent (``o_``); add features."""
    def side(prefix):
        return values.select(*BRACKET, F.col("name").alias(f"{prefix}name"),
                             F.col("complete").alias(f"{prefix}complete"),
                             *[F.col(v).alias(f"{prefix}{v}") for _, v, _ in FEATURES])
    t = side("t_").withColumnRenamed("division", "t_division").withColumnRenamed("season", "t_season")
    o = side("o_").withColumnRenamed("division", "o_division").withColumnRenamed("season", "o_season")
    j = slots.join(t, (F.col("division") == F.col("t_division")) & (F.col("season") == F.col("t_season"))
                   & (F.col("team") == F.col("t_name")), "left")
    j = j.join(o, (F.col("division") == F.col("o_division")) & (F.col("season") == F.col("o_season"))
               & (F.col("opponent") == F.col("o_name")), "left")
    complete = F.coalesce(F.col("t_complete"), F.lit(False)) & F.coalesce(F.col("o_complete"), F.lit(False))
    feats = [(F.col(f"t_{v}") - F.col(f"o_{v}")).cast(t).alias(f"f_{v}") for _, v, t in FEATURES]
    keep = [c for c in slots.columns]
    return j.select(*keep, complete.alias("complete"), *feats)


def matchup_features(matchups: DataFrame, entrants: DataFrame, ratings_a: DataFrame,
                     ratings_b: DataFrame) -> DataFrame:
    """First-round slots of every bracket with their eleven features."""
    slots = with_round_numbers(matchups)
    values = side_values(entrants, ratings_a, ratings_b, first_round_names(slots))
    r1 = slots.where(F.col("round_no") == 1)
    f = attach_sides(r1, values)
    return f.select("division", "season", "round_name", "matchup_id", "team", "opponent", "complete",
                    *FEATURE_COLUMNS)


def score(features: DataFrame, weights: dict[str, float] | DataFrame, intercept: float) -> DataFrame:
    """Add ``p`` (team side wins), ``winner`` and ``winner_p``; a tie goes to the opponent.

    ``weights`` may be a table (season, weights, intercept) that has a model of
    its own for each season, with the weights in feature order.
    """
    if isinstance(weights, DataFrame):
        z = F.col("_model.intercept")
        for i, column in enumerate(FEATURE_COLUMNS):
            z = z + F.get("_model.weights", i) * F.col(column).cast("double")
        models = weights.select("season", F.struct("weights", "intercept").alias("_model"))
        s = features.join(models, "season").withColumn("p", sigmoid(z)).drop("_model")
    else:
        s = features.withColumn("p", sigmoid(linear_score(weights, intercept)))
    team_wins = F.col("p") > 0.5
    return (s.withColumn("winner", F.when(team_wins, F.col("team")).otherwise(F.col("opponent")))
             .withColumn("winner_p", F.when(team_wins, F.col("p")).otherwise(1 - F.col("p"))))


def score_round_one(matchups, entrants, ratings_a, ratings_b, weights=None, intercept=None) -> DataFrame:
    """Scored first-round slots whose sides can both be rated."""
    weights = DEFAULT_WEIGHTS if weights is None else weights
    intercept = DEFAULT_INTERCEPT if intercept is None else intercept
    f = matchup_features(matchups, entrants, ratings_a, ratings_b).where(F.col("complete"))
    s = score(f, weights, intercept)
    return s.select("division", "season", "round_name", "matchup_id", "team", "opponent", "p", "winner", "winner_p")


def advance(results: DataFrame, next_slots: DataFrame) -> DataFrame:
    """Fill next-round slots from this round's winners (slot m feeds (m+1) div 2).

    One small aggregate per next slot gathers its two feeders; the slot row
    keeps its own venue and day.
    """
    feed = results.groupBy(*BRACKET, ((F.col("matchup_id") + 1) / 2).cast("int").alias("matchup_id")).agg(
        F.max(F.when(F.col("matchup_id") % 2 == 1, F.col("winner"))).alias("team"),
        F.max(F.when(F.col("matchup_id") % 2 == 0, F.col("winner"))).alias("opponent"))
    return next_slots.drop("team", "opponent").join(feed, [*BRACKET, "matchup_id"], "left")


def advance_round(matchups, entrants, ratings_a, ratings_b, weights=None, intercept=None) -> DataFrame:
    """Second-round slots filled from first-round picks, for fully scored brackets."""
    slots = with_round_numbers(matchups)
    picks = score_round_one(matchups, entrants, ratings_a, ratings_b, weights, intercept)
    r1 = slots.where(F.col("round_no") == 1)
    n1 = r1.groupBy(*BRACKET).agg(F.count(F.lit(1)).alias("_n1"))
    np_ = picks.groupBy(*BRACKET).agg(F.count(F.lit(1)).alias("_np"))
    full = n1.join(np_, BRACKET).where(F.col("_n1") == F.col("_np")).select(*BRACKET)
    r2 = slots.where(F.col("round_no") == 2).join(full, BRACKET, "left_semi")
    out = advance(picks.join(full, BRACKET, "left_semi"), r2)
    return out.select("division", "season", "round_name", "matchup_id", "team", "opponent",
                      "location_city", "location_state", "day_of_week")


RESULT_COLUMNS = ["division", "season", "round_name", "matchup_id", "team", "opponent", "p", "winner", "winner_p",
                  "location_city", "location_state", "day_of_week"]


def resolve(matchups: DataFrame, entrants: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame,
            weights=None, intercept=None, check_shape: bool = True) -> tuple[DataFrame, DataFrame]:
    """Play out every bracket; returns (results, unresolved).

    ``results`` has one row per slot of each resolved bracket, with
    ``round_no``.  ``unresolved`` lists each bracket that was not played:
    problem ``unscorable`` with its first slot that could not be scored
    (round order, then ``matchup_id``), or, with ``check_shape``, the
    bracket's shape problem (``size``, ``ids``, ``sides``) when its slots do
    not form the structure the resolver assumes.
    """
    from courtside.plans.crosscheck import bracket_shape_check  # the checks module builds on this one
    weights = DEFAULT_WEIGHTS if weights is None else weights
    intercept = DEFAULT_INTERCEPT if intercept is None else intercept
    misshapen = None
    if check_shape:
        misshapen = cut_lineage(bracket_shape_check(matchups, entrants).where(~F.col("ok"))
                                .select(*BRACKET, "problem"))
        matchups = matchups.join(misshapen, BRACKET, "left_anti")
    slots = cut_lineage(with_round_numbers(matchups))
    values = cut_lineage(side_values(entrants, ratings_a, ratings_b, first_round_names(slots)))
    max_round = slots.agg(F.max("round_no")).first()[0] or 0
    current = slots.where(F.col("round_no") == 1)
    done, failed = [], []
    scorable = F.col("complete") & F.col("team").isNotNull() & F.col("opponent").isNotNull()
    for k in range(1, max_round + 1):
        # one materialised step per round; everything below reads it
        scored = cut_lineage(score(attach_sides(current, values), weights, intercept)
                             .withColumn("_ok", scorable))
        first_bad = (scored.where(~F.col("_ok")).groupBy(*BRACKET)
                     .agg(F.min(F.struct("round_no", "matchup_id", "round_name")).alias("_b"))
                     .select(*BRACKET, F.col("_b.round_name").alias("round_name"),
                             F.col("_b.matchup_id").alias("matchup_id"), F.col("_b.round_no").alias("round_no")))
        failed.append(first_bad)
        good = scored.where(F.col("_ok")).join(first_bad.select(*BRACKET), BRACKET, "left_anti") \
            .select(*RESULT_COLUMNS, "round_no")
        done.append(good)
        if k < max_round:
            nxt = slots.where(F.col("round_no") == k + 1).join(good.select(*BRACKET).distinct(), BRACKET, "left_semi")
            current = advance(good, nxt)
    if not done:  # no bracket left to play: typed empty results
        nothing = score(attach_sides(slots.where(F.lit(False)), values), weights, intercept).withColumn("_ok", scorable)
        done.append(nothing.select(*RESULT_COLUMNS, "round_no"))
        failed.append(nothing.select(*BRACKET, "round_name", "matchup_id", "round_no"))
    unresolved = failed[0]
    for f in failed[1:]:
        unresolved = unresolved.unionByName(f)
    # a bracket can fail in a later round; keep only its first failure
    unresolved = unresolved.groupBy(*BRACKET).agg(F.min(F.struct("round_no", "matchup_id", "round_name")).alias("_b")) \
        .select(*BRACKET, F.col("_b.round_name").alias("round_name"), F.col("_b.matchup_id").alias("matchup_id"),
                F.lit("unscorable").alias("problem"))
    results = done[0]
    for d in done[1:]:
        results = results.unionByName(d)
    results = results.join(unresolved, BRACKET, "left_anti")
    if misshapen is not None:
        unresolved = unresolved.unionByName(misshapen.select(
            *BRACKET, F.lit(None).cast("string").alias("round_name"), F.lit(None).cast("int").alias("matchup_id"),
            "problem"))
    return results, unresolved


def resolve_brackets(matchups, entrants, ratings_a, ratings_b, weights=None, intercept=None) -> DataFrame:
    results, _ = resolve(matchups, entrants, ratings_a, ratings_b, weights, intercept)
    return results.orderBy(*BRACKET, "round_no", "matchup_id").select(*RESULT_COLUMNS)


def bracket_champions(results: DataFrame) -> DataFrame:
    """Champion per resolved bracket, its final's probability and its path's."""
    final_no = results.groupBy(*BRACKET).agg(F.max("round_no").alias("_final"))
    final = (results.join(final_no, BRACKET).where(F.col("round_no") == F.col("_final"))
             .select(*BRACKET, F.col("winner").alias("champion"), F.col("winner_p").alias("final_p")))
    path = results.join(final, BRACKET).where(F.col("winner") == F.col("champion")).groupBy(*BRACKET).agg(
        F.product("winner_p").alias("path_p"), F.count(F.lit(1)).cast("int").alias("games"))
    return final.join(path, BRACKET).select("division", "season", "champion", "final_p", "path_p", "games")


def describe_bracket_results(results: DataFrame) -> DataFrame:
    """``<winner> defeats <loser> in the <round> | <winner_p, 2 places>`` per game."""
    loser = F.when(F.col("winner") == F.col("team"), F.col("opponent")).otherwise(F.col("team"))
    prob = F.round(F.col("winner_p"), 2).cast("string")
    line = F.concat(F.col("winner"), F.lit(" defeats "), loser, F.lit(" in the "), F.col("round_name"),
                    F.lit(" | "), prob)
    return results.select("division", "season", "round_name", "matchup_id", line.alias("line"))


def pick_diff(matchups, entrants, ratings_a, ratings_b, weights_a, intercept_a, weights_b, intercept_b) -> DataFrame:
    """First-round slots whose pick changes between two weight vectors.

    Both vectors score the same feature rows in one projection; only slots
    where the picked side differs are kept, with both probabilities.
    """
    f = matchup_features(matchups, entrants, ratings_a, ratings_b).where(F.col("complete"))
    pa = sigmoid(linear_score(weights_a, intercept_a))
    pb = sigmoid(linear_score(weights_b, intercept_b))
    s = f.select("division", "season", "round_name", "matchup_id", "team", "opponent",
                 pa.alias("p_a"), pb.alias("p_b"))
    def pick(p):
        return F.when(F.col(p) > 0.5, F.col("team")).otherwise(F.col("opponent"))

    s = s.withColumn("pick_a", pick("p_a")).withColumn("pick_b", pick("p_b"))
    return s.where(F.col("pick_a") != F.col("pick_b"))
