"""Probabilistic brackets: exact round-reach probabilities and Monte Carlo odds.

Every game is a weighted coin flip: the side entering from the odd slot (the
team side) beats the other with ``p = sigmoid(b + w . (x_team - x_opp))``.
Because the score is linear, ``p = sigmoid(b + s_team - s_opp)`` with one
score ``s = w . x`` per entrant.

Round-reach probabilities are computed exactly, round by round for all
brackets at once.  A slot of round k can be reached by 2**(k-1) entrants from
each side, so the join that pairs them emits 4**(k-1) rows for that slot; over
a bracket of n entrants that is n(n-1)/2 pairs in total, each pair of
entrants once (the games that can happen), bounded by the bracket size and
not by the data volume.  Brackets that fail the shape check are not played:
their slots don't lead to one final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.simulate import simulate_chunk
from courtside.operators.features import FEATURES
from courtside.plans.brackets import (BRACKET, DEFAULT_INTERCEPT, DEFAULT_WEIGHTS, first_round_names, side_values,
                                      with_round_numbers)
from courtside.plans.crosscheck import bracket_shape_check
from courtside.session import cut_lineage


def entrant_scores(matchups, entrants, ratings_a, ratings_b, weights, intercept):
    """First-round slots of kept brackets with each side's score ``s = w . x``.

    A bracket is kept when it passes the shape check and every first-round side
    matches exactly one row in each input.
    """
    sound = bracket_shape_check(matchups, entrants).where("ok").select(*BRACKET)
    slots = cut_lineage(with_round_numbers(matchups.join(sound, BRACKET, "left_semi")))
    values = side_values(entrants, ratings_a, ratings_b, first_round_names(slots))
    s = F.lit(0.0)
    for name, v, _ in FEATURES:
        s = s + F.lit(float(weights.get(name, 0.0))) * F.col(v).cast("double")
    values = values.select(*BRACKET, "name", "complete", s.alias("s"))
    r1 = slots.where(F.col("round_no") == 1)
    t = values.select(*BRACKET, F.col("name").alias("team"), F.col("complete").alias("_ct"), F.col("s").alias("s_team"))
    o = values.select(*BRACKET, F.col("name").alias("opponent"), F.col("complete").alias("_co"), F.col("s").alias("s_opp"))
    j = r1.join(t, [*BRACKET, "team"], "left").join(o, [*BRACKET, "opponent"], "left")
    ok = F.coalesce("_ct", F.lit(False)) & F.coalesce("_co", F.lit(False))
    kept = j.groupBy(*BRACKET).agg(F.bool_and(ok).alias("_ok")).where("_ok").select(*BRACKET)
    first = j.join(kept, BRACKET, "left_semi").select(*BRACKET, "matchup_id", "team", "opponent", "s_team", "s_opp")
    return slots, cut_lineage(first)


def win_chance(s_team, s_opp, intercept):
    """Chance that the team side wins, from both sides' scores."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(float(intercept)) + s_team - s_opp)))


def round_reach_probabilities(matchups, entrants, ratings_a, ratings_b, weights=None, intercept=None) -> DataFrame:
    """Exact probability that each entrant wins its slot in each round."""
    return slot_win_probabilities(matchups, entrants, ratings_a, ratings_b, weights, intercept).select(*BRACKET, "team", "round_name", "win_prob")


def slot_win_probabilities(matchups, entrants, ratings_a, ratings_b, weights=None, intercept=None) -> DataFrame:
    """(division, season, round_no, round_name, matchup_id, team, win_prob) for every slot and entrant that can win it."""
    weights = DEFAULT_WEIGHTS if weights is None else weights
    intercept = DEFAULT_INTERCEPT if intercept is None else intercept
    slots, first = entrant_scores(matchups, entrants, ratings_a, ratings_b, weights, intercept)
    p = win_chance(F.col("s_team"), F.col("s_opp"), intercept)
    state = first.select(*BRACKET, "matchup_id", F.explode(F.array(
        F.struct(F.col("team").alias("name"), F.col("s_team").alias("s"), p.alias("prob")),
        F.struct(F.col("opponent").alias("name"), F.col("s_opp").alias("s"), (1 - p).alias("prob")),
    )).alias("x")).select(*BRACKET, "matchup_id", "x.*").withColumn("round_no", F.lit(1))
    state = cut_lineage(state)
    rounds = [state]
    max_round = slots.join(first.select(*BRACKET).distinct(), BRACKET, "left_semi").agg(F.max("round_no")).first()[0] or 0
    for k in range(2, max_round + 1):
        nxt = state.withColumn("slot", ((F.col("matchup_id") + 1) / 2).cast("int"))
        t = nxt.where(F.col("matchup_id") % 2 == 1).select(*BRACKET, "slot", F.col("name").alias("t_name"),
                                                            F.col("s").alias("t_s"), F.col("prob").alias("t_prob"))
        o = nxt.where(F.col("matchup_id") % 2 == 0).select(*BRACKET, "slot", F.col("name").alias("o_name"),
                                                            F.col("s").alias("o_s"), F.col("prob").alias("o_prob"))
        pairs = t.join(o, [*BRACKET, "slot"]).withColumn("pw", win_chance(F.col("t_s"), F.col("o_s"), intercept))
        tw = pairs.groupBy(*BRACKET, "slot", "t_name", "t_s", "t_prob").agg(
            F.sum(F.col("o_prob") * F.col("pw")).alias("_x")).select(
            *BRACKET, F.col("slot").alias("matchup_id"), F.col("t_name").alias("name"), F.col("t_s").alias("s"),
            (F.col("t_prob") * F.col("_x")).alias("prob"))
        ow = pairs.groupBy(*BRACKET, "slot", "o_name", "o_s", "o_prob").agg(
            F.sum(F.col("t_prob") * (1 - F.col("pw"))).alias("_x")).select(
            *BRACKET, F.col("slot").alias("matchup_id"), F.col("o_name").alias("name"), F.col("o_s").alias("s"),
            (F.col("o_prob") * F.col("_x")).alias("prob"))
        state = cut_lineage(tw.unionByName(ow).withColumn("round_no", F.lit(k)))
        rounds.append(state)
    allr = rounds[0]
    for r in rounds[1:]:
        allr = allr.unionByName(r)
    names = slots.select(*BRACKET, "round_no", "round_name").distinct()
    return allr.join(names, [*BRACKET, "round_no"]).select(
        *BRACKET, "round_no", "round_name", "matchup_id", F.col("name").alias("team"), F.col("prob").alias("win_prob"))


def best_pool_bracket(win_probs: DataFrame, points: float = 1.0, growth: float = 2.0) -> DataFrame:
    """The filled bracket with the most expected pool points, from :func:`slot_win_probabilities`.

    A right pick earns ``points`` in the first round and ``growth`` times as many
    in each later one.  Going up the rounds, an entrant's value in a slot is what
    the best filling of the slot's part of the bracket earns if that entrant wins
    it; going down from the final, each slot takes its parent's pick if that comes
    from here, else its own best entrant.
    """
    probs = cut_lineage(win_probs.withColumn("expected_points", F.col("win_prob") * points * F.pow(F.lit(growth), F.col("round_no") - 1)))
    last = probs.agg(F.max("round_no")).first()[0] or 0
    value = F.struct(F.col("value"), F.col("team"), F.col("slot_1"))
    state, best = None, {}
    for k in range(1, last + 1):
        now = probs.where(F.col("round_no") == k).select(*BRACKET, "matchup_id", "team", "expected_points")
        if state is None:
            now = now.withColumn("slot_1", F.col("matchup_id")).withColumn("value", F.col("expected_points"))
        else:
            # the feeder that the entrant does not come from is filled at its best
            other = best[k - 1].select(*BRACKET, (F.col("matchup_id") - 1).bitwiseXOR(F.lit(1)).alias("_feeder"), F.col("best.value").alias("_other"))
            below = state.select(*BRACKET, "team", "slot_1", (F.col("matchup_id") - 1).alias("_feeder"), F.col("value").alias("_own")).join(other, [*BRACKET, "_feeder"])
            now = now.join(below, [*BRACKET, "team"]).withColumn("value", F.col("expected_points") + F.col("_own") + F.col("_other"))
        state = cut_lineage(now.select(*BRACKET, "matchup_id", "team", "slot_1", "value"))
        best[k] = cut_lineage(state.groupBy(*BRACKET, "matchup_id").agg(F.max(value).alias("best")))
    picks, pick = [], None
    for k in range(last, 0, -1):
        chosen = best[k].select(*BRACKET, "matchup_id", F.col("best.team").alias("team"), F.col("best.slot_1").alias("slot_1"))
        if pick is not None:
            above = pick.select(*BRACKET, F.col("matchup_id").alias("_parent"), F.col("team").alias("_team"), F.col("slot_1").alias("_slot_1"))
            from_here = F.floor((F.col("_slot_1") - 1) / 2 ** (k - 1)) + 1 == F.col("matchup_id")
            # a bracket of fewer rounds has its final here, without a parent
            chosen = (chosen.withColumn("_parent", ((F.col("matchup_id") + 1) / 2).cast("int")).join(above, [*BRACKET, "_parent"], "left")
                      .select(*BRACKET, "matchup_id", *(F.when(from_here, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("team", "slot_1"))))
        pick = cut_lineage(chosen)
        picks.append(pick.withColumn("round_no", F.lit(k)))
    if not picks:
        picks = [probs.select(*BRACKET, "matchup_id", "team", F.col("matchup_id").alias("slot_1"), "round_no")]
    filled = picks[0]
    for p in picks[1:]:
        filled = filled.unionByName(p)
    return filled.join(probs, [*BRACKET, "round_no", "matchup_id", "team"]).select(
        *BRACKET, "round_name", "matchup_id", F.col("team").alias("pick"), "win_prob", "expected_points")


def monte_carlo_bracket_odds(matchups, entrants, ratings_a, ratings_b, weights=None, intercept=None,
                             runs: int = 10000, chunk: int = 1000, seed: int = 42) -> DataFrame:
    """Share of ``runs`` simulated brackets won by each entrant.

    Runs are split into chunks of ``chunk``; each (bracket, chunk) group is
    simulated in one task with its own seed, so work spreads over the
    cluster and the result does not depend on how tasks are scheduled.
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    intercept = DEFAULT_INTERCEPT if intercept is None else float(intercept)
    _, first = entrant_scores(matchups, entrants, ratings_a, ratings_b, weights, intercept)
    n_chunks = (runs + chunk - 1) // chunk
    sizes = [min(chunk, runs - i * chunk) for i in range(n_chunks)]
    parts = first.select("*", F.explode(F.array(*[F.lit(i) for i in range(n_chunks)])).alias("chunk"))
    parts = parts.withColumn("seed_key", F.xxhash64(F.lit(seed), *BRACKET, "chunk"))
    size_of = F.element_at(F.array(*[F.lit(s) for s in sizes]), F.col("chunk") + 1)
    parts = parts.withColumn("runs", size_of)

    def play(pdf):
        return simulate_chunk(pdf, int(pdf["runs"].iloc[0]), intercept)

    sims = parts.groupBy(*BRACKET, "chunk").applyInPandas(
        play, "division string, season int, team string, titles long")
    return sims.groupBy(*BRACKET, "team").agg((F.sum("titles") / F.lit(float(runs))).alias("title_share"))
