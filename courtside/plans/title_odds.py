"""Each entrant's chance of winning its bracket, day by day as results come in.

The log names a game's winner from the first day on which it has a result until
a row of a later day names the other side; between the two the slot is settled.
All days of all brackets are played up the rounds together.  The winner of a
settled slot goes on alone, so the pairs to weigh shrink as a bracket proceeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.names import with_name_form
from courtside.operators.gamelog import current_log
from courtside.plans.bracket_odds import entrant_scores, win_chance
from courtside.plans.brackets import BRACKET, DEFAULT_INTERCEPT, DEFAULT_WEIGHTS
from courtside.session import cut_lineage

DAY = [*BRACKET, "day_no", "game_date"]


def settled_games(rows: DataFrame) -> DataFrame:
    """(bracket, round_name, form_a, form_b, winner_form, since, until): who won a pairing, from ``since`` to before ``until``.

    ``rows`` are bracket rows with ``team_form`` and ``opponent_form``.  Without a
    later row that disagrees, ``until`` is null.
    """
    winner = F.when(F.col("wins") == 1, F.col("team_form")).otherwise(F.col("opponent_form"))
    pair = [*BRACKET, "round_name", "form_a", "form_b"]
    named = (rows.where("wins is not null and team_form != opponent_form")
             .select(*BRACKET, "round_name", F.least("team_form", "opponent_form").alias("form_a"),
                     F.greatest("team_form", "opponent_form").alias("form_b"), winner.alias("winner_form"), "game_date")
             .groupBy(*pair, "winner_form").agg(F.min("game_date").alias("since")))
    # a pairing has one or two sides named as its winner
    sides = named.groupBy(*pair).agg(F.min(F.struct("since", "winner_form")).alias("first"), F.max("since").alias("last"), F.count("*").alias("sides"))
    return (sides.select(*pair, "first.winner_form", "first.since", F.when(F.col("sides") > 1, F.col("last")).alias("until"))
            .where("until is null or since < until"))


def title_odds_by_day(log: DataFrame, matchups: DataFrame, entrants: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame,
                      weights: dict[str, float] | None = None, intercept: float | None = None) -> DataFrame:
    """Chance of the title per bracket, day and entrant, those already out included.

    Day 0 comes before the first result; the other days are those with bracket
    games in the log.  Log names match entrants in their normal form.  A slot
    whose sides share that form stays open.
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    intercept = DEFAULT_INTERCEPT if intercept is None else intercept
    slots, first = entrant_scores(matchups, entrants, ratings_a, ratings_b, weights, intercept)
    rows = current_log(log, columns=[*BRACKET, "game_date", "team", "opponent", "wins", "round_name"]).where("round_name is not null")
    rows = cut_lineage(with_name_form(with_name_form(rows, "team", "team_form"), "opponent", "opponent_form"))
    rounds = cut_lineage(slots.select(*BRACKET, "round_name", "round_no").distinct())
    results = cut_lineage(settled_games(rows).join(rounds, [*BRACKET, "round_name"]).drop("round_name"))

    brackets = rounds.groupBy(*BRACKET).agg(F.max("round_no").alias("last_round")).join(first.select(*BRACKET), BRACKET, "left_semi")
    dates = rows.groupBy(*BRACKET).agg(F.array_sort(F.collect_set("game_date")).alias("dates"))
    days = brackets.join(dates, BRACKET, "left").select(
        *BRACKET, "last_round", F.posexplode(F.concat(F.array(F.lit(None).cast("date")), F.coalesce("dates", F.array().cast("array<date>")))).alias("day_no", "game_date"))

    # a side enters the first round like the winner of a settled slot
    sides = first.select(*BRACKET, F.inline(F.array(
        F.struct((F.col("matchup_id") * 2 - 1).alias("slot"), F.col("team").alias("team"), F.col("s_team").alias("score")),
        F.struct((F.col("matchup_id") * 2).alias("slot"), F.col("opponent").alias("team"), F.col("s_opp").alias("score")))))
    start = cut_lineage(with_name_form(sides, "team", "form").join(days, BRACKET).withColumns({"chance": F.lit(1.0), "settled": F.lit(True)}))
    state, champions = start, []
    for k in range(1, (brackets.agg(F.max("last_round")).first()[0] or 0) + 1):
        state = cut_lineage(play_round(state.where(F.col("last_round") >= k), results.where(F.col("round_no") == k).drop("round_no"), intercept))
        champions.append(state.where(F.col("last_round") == k).select(*BRACKET, "day_no", "team", "chance"))
    won = start.select(*BRACKET, "day_no", "team", F.lit(0.0).alias("chance"))
    for c in champions:
        won = won.unionByName(c)
    won = won.groupBy(*BRACKET, "day_no", "team").agg(F.sum("chance").alias("title_p"))
    return won.join(days.drop("last_round"), [*BRACKET, "day_no"]).select(*DAY, "team", "title_p")


def play_round(state: DataFrame, results: DataFrame, intercept: float) -> DataFrame:
    """Chances to win the next slot, from those to have won the one before."""
    place = [*DAY, "last_round", "slot"]
    fields = ["team", "form", "score", "chance", "settled"]
    into = state.withColumn("_odd", F.col("slot") % 2 == 1).withColumn("slot", F.floor((F.col("slot") + 1) / 2).cast("int"))
    one = into.where("_odd").select(*BRACKET, "day_no", "game_date", "last_round", "slot", F.struct(*fields).alias("a"))
    two = into.where("not _odd").select(*BRACKET, "day_no", "slot", F.struct(*fields).alias("b"))
    pairs = one.join(two, [*BRACKET, "day_no", "slot"])
    # only sides that are certain can have a result; for others the key is null and matches nothing
    certain = F.col("a.settled") & F.col("b.settled")
    pairs = pairs.withColumns({"form_a": F.when(certain, F.least("a.form", "b.form")), "form_b": F.when(certain, F.greatest("a.form", "b.form"))})
    known = results.withColumnsRenamed({"division": "_division", "season": "_season", "form_a": "_form_a", "form_b": "_form_b"})
    pairs = pairs.join(known, (F.col("division") == F.col("_division")) & (F.col("season") == F.col("_season")) & (F.col("form_a") == F.col("_form_a"))
                       & (F.col("form_b") == F.col("_form_b")) & (F.col("since") <= F.col("game_date"))
                       & (F.col("until").isNull() | (F.col("game_date") < F.col("until"))), "left")
    decided = F.col("winner_form").isNotNull()
    both = F.col("a.chance") * F.col("b.chance")
    p = win_chance(F.col("a.score"), F.col("b.score"), intercept)

    def side(name: str, wins):
        chance = F.when(~decided, both * wins).when(F.col(f"{name}.form") == F.col("winner_form"), both)
        return F.struct(*(F.col(f"{name}.{f}").alias(f) for f in ("team", "form", "score")), chance.alias("chance"))

    each = pairs.select(*place, decided.alias("settled"), F.inline(F.array(side("a", p), side("b", 1 - p)))).where("chance is not null")
    return each.groupBy(*place, "team", "form", "score").agg(F.sum("chance").alias("chance"), F.bool_or("settled").alias("settled"))
