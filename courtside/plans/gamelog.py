"""Reports over the contest log.

Each job reads the raw log, reduces it to current rows (latest recording per
entry) and, where it counts games rather than rows, to one row per contest
key.  Groupings are plain aggregates, so Spark combines partial counts before
every shuffle and a hot key such as the catch-all opponent costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.names import folded_udf, normal_form_udf, with_name_form
from courtside.functions.text import strip
from courtside.operators.gamelog import (KEY, current_games, current_log, one_row_per_key, with_contest_key)

OUTSIDE = "Non-Division"


def contest_keys(log: DataFrame) -> DataFrame:
    """Every current row with its contest key and how many rows share it."""
    cur = with_contest_key(current_log(log, columns=["team", "opponent", "wins", "game_date", "season"]))
    counts = (cur.where(F.col("winner").isNotNull()).groupBy(*KEY)
              .agg(F.count(F.lit(1)).alias("key_rows")))
    return cur.join(counts, KEY, "left").select("entry_id", "winner", "game_date", "season", "key_rows")


def dedupe_mirrored_games(log: DataFrame, seed: int = 42) -> DataFrame:
    """One current row per game, kept by a seeded draw; the key's row count."""
    one = one_row_per_key(current_games(log, columns=[]), KEY, pick="random", seed=seed)
    return one.select("winner", "game_date", "season", "rows_in_key", "entry_id")


def season_standings(log: DataFrame) -> DataFrame:
    """Won-lost record and points per (division, season, team)."""
    cur = current_log(log, columns=["division", "season", "team", "wins", "team_score", "opponent_score", "round_name"])
    scored = F.col("team_score").isNotNull() & F.col("opponent_score").isNotNull()
    g = cur.groupBy("division", "season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("wins") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("wins") == 0, 1)).alias("losses"),
        F.sum(F.when(scored, F.col("team_score").cast("long"))).alias("points_for"),
        F.sum(F.when(scored, F.col("opponent_score").cast("long"))).alias("points_against"),
        F.count(F.when(scored, 1)).alias("scored"),
        F.count("round_name").alias("bracket_games"))
    decided = F.col("wins") + F.col("losses")
    return g.select("division", "season", "team", "games", "wins", "losses",
                    F.when(decided > 0, F.col("wins") / decided).alias("win_pct"),
                    F.coalesce("points_for", F.lit(0)).alias("points_for"),
                    F.coalesce("points_against", F.lit(0)).alias("points_against"),
                    "scored", "bracket_games")


def strength_of_schedule(log: DataFrame, top: int = 25) -> DataFrame:
    """Opponents' power rank per (division, season, team) and outside games."""
    cur = current_log(log, columns=["division", "season", "team", "opponent", "opponent_rpi", "wins"])
    return cur.groupBy("division", "season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("opponent") == OUTSIDE, 1)).alias("outside"),
        F.count("opponent_rpi").alias("ranked"),
        F.avg("opponent_rpi").alias("mean_opp_rpi"),
        F.min("opponent_rpi").alias("best_opp_rpi"),
        F.count(F.when((F.col("wins") == 1) & (F.col("opponent_rpi") <= top), 1)).alias("wins_vs_top"))


def _seeded_games(log: DataFrame) -> DataFrame:
    rows = current_games(log, ["round_name", "seed", "opponent_seed"]).where(F.col("round_name").isNotNull() & F.col("seed").isNotNull()
                                    & F.col("opponent_seed").isNotNull())
    g = one_row_per_key(rows, KEY, pick="smallest", count_as=None)
    won = F.col("wins") == 1
    return (g.withColumn("winner_seed", F.when(won, F.col("seed")).otherwise(F.col("opponent_seed")))
             .withColumn("loser_seed", F.when(won, F.col("opponent_seed")).otherwise(F.col("seed"))))


def seed_matchup_win_rates(log: DataFrame) -> DataFrame:
    """How often the better (lower) seed wins, per seed pairing."""
    g = _seeded_games(log).where(F.col("seed") != F.col("opponent_seed"))
    out = g.groupBy(F.least("seed", "opponent_seed").alias("low_seed"),
                    F.greatest("seed", "opponent_seed").alias("high_seed")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner_seed") < F.col("loser_seed"), 1)).alias("low_wins"))
    return out.withColumn("low_win_rate", F.col("low_wins") / F.col("games"))


def upsets_by_round(log: DataFrame) -> DataFrame:
    """Wins by the worse seed per season and round."""
    g = _seeded_games(log)
    out = g.groupBy("season", "round_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner_seed") > F.col("loser_seed"), 1)).alias("upsets"))
    return out.withColumn("upset_rate", F.col("upsets") / F.col("games"))


def favorite_win_rate_by_gap(log: DataFrame, width: int = 5) -> DataFrame:
    """Win rate of the better power rank by rank-gap band, all games and bracket games."""
    rows = current_games(log, ["rpi", "opponent_rpi", "round_name"]).where(F.col("rpi").isNotNull() & F.col("opponent_rpi").isNotNull()
                                    & (F.col("rpi") != F.col("opponent_rpi")))
    g = one_row_per_key(rows, KEY, pick="smallest", count_as=None)
    gap = F.abs(F.col("rpi") - F.col("opponent_rpi"))
    fav_won = ((F.col("wins") == 1) & (F.col("rpi") < F.col("opponent_rpi"))) | \
              ((F.col("wins") == 0) & (F.col("opponent_rpi") < F.col("rpi")))
    g = g.select(((gap - 1) / width).cast("int").alias("_band"),
                 fav_won.alias("fav"), F.col("round_name").isNotNull().alias("is_bracket"))
    g = g.withColumn("bucket", F.col("_band") * width + 1)
    sides = g.select("bucket", "fav", F.explode(
        F.when(F.col("is_bracket"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    ).alias("bracket_only"))
    out = sides.groupBy("bracket_only", "bucket").agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("fav"), 1)).alias("favorite_wins"))
    return out.withColumn("rate", F.col("favorite_wins") / F.col("games"))


def head_to_head_history(log: DataFrame) -> DataFrame:
    """Games and wins per unordered pair of names that met, over all seasons."""
    g = one_row_per_key(current_games(log, []), KEY, pick="smallest", count_as=None)
    a, b = F.least("team", "opponent"), F.greatest("team", "opponent")
    return g.groupBy(a.alias("name_a"), b.alias("name_b")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner") == a, 1)).alias("a_wins"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"))


def team_bracket_history(log: DataFrame, entrants: DataFrame) -> DataFrame:
    """Per entrant: bracket games won and played and the last round reached."""
    rows = current_games(log, ["division", "round_name"]).where(F.col("round_name").isNotNull())
    sides = rows.select("division", "season", "game_date", "round_name", "winner",
                        F.explode(F.array_distinct(F.array("team", "opponent"))).alias("name"))
    per_day = sides.groupBy("division", "season", "name", "game_date").agg(
        F.min("round_name").alias("round_name"),
        F.max(F.when(F.col("winner") == F.col("name"), 1).otherwise(0)).alias("won"))
    per_team = per_day.groupBy("division", "season", "name").agg(
        F.sum("won").cast("long").alias("won"), F.count(F.lit(1)).alias("played"),
        F.max(F.struct("game_date", "round_name")).alias("_last"))
    e = entrants.join(per_team, (entrants["division"] == per_team["division"]) & (entrants["season"] == per_team["season"])
                      & (entrants["team"] == per_team["name"]), "left")
    return e.select(entrants["division"], entrants["season"], entrants["team"], entrants["seed"],
                    F.coalesce(per_team["won"], F.lit(0)).alias("won"),
                    F.coalesce(per_team["played"], F.lit(0)).alias("played"),
                    F.col("_last.round_name").alias("last_round"))


def site_margin(log: DataFrame) -> DataFrame:
    """Win rate and mean scoring margin by site, per division."""
    cur = current_log(log, columns=["division", "site", "wins", "team_score", "opponent_score"])
    scored = F.col("team_score").isNotNull() & F.col("opponent_score").isNotNull()
    return cur.groupBy("division", "site").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("wins").alias("decided"),
        F.avg("wins").alias("win_rate"),
        F.count(F.when(scored, 1)).alias("scored"),
        F.avg(F.when(scored, F.col("team_score") - F.col("opponent_score"))).alias("mean_margin"))


def game_log_profile(log: DataFrame) -> DataFrame:
    """Nulls and distinct values per column, with table-level repeat counts.

    Rows and nulls are counted in one plain aggregate.  For the distinct values,
    which compare as exact text, the columns are unpivoted into (column, value)
    pairs, so one distinct covers every column.
    """
    cols = log.columns
    long = log.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    counts = log.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    per_col = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(c).alias("nulls")) for c in cols]))).where("rows > 0")
    distinct = (long.where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct")))
    # one shuffle on entry_id serves both the whole-row distinct and the
    # per-entry count (hash partitioning on entry_id satisfies both)
    per_entry = (log.repartition("entry_id").distinct().groupBy("entry_id").agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.sum("n").alias("distinct_rows"), F.count(F.when(F.col("n") >= 2, 1)).alias("reentered")))
    totals = per_entry.select(F.struct("distinct_rows", "reentered")).scalar()
    out = per_col.join(distinct, "column_name", "left").withColumn("_t", totals)
    return out.select("column_name", "rows", "nulls", F.coalesce("distinct", F.lit(0)).alias("distinct"),
                      (F.col("rows") - F.coalesce(F.col("_t.distinct_rows"), F.lit(0))).alias("repeated_rows"),
                      F.coalesce(F.col("_t.reentered"), F.lit(0)).alias("reentered"))


def late_recorded_games(log: DataFrame, lag_days: int = 7) -> DataFrame:
    """Distinct rows recorded more than ``lag_days`` after the game's day began."""
    # partition once by entry_id: the distinct and the per-entry first recording need no further shuffle
    rows = log.repartition("entry_id").distinct()
    rows = rows.withColumn("_first", F.min("recorded_at").over(Window.partitionBy("entry_id")))
    start = F.col("game_date").cast("timestamp")
    late = rows.where(F.col("recorded_at") > start + F.make_interval(days=F.lit(lag_days)))
    return late.select(
        "entry_id", "recorded_at", "season", "game_date",
        F.date_diff("recorded_at", "game_date").alias("lag_days"),
        (F.col("recorded_at") > F.col("_first")).alias("corrected"))


def name_variants(log: DataFrame) -> DataFrame:
    """Spellings in the log that differ only by case, spacing or accents.

    Name occurrences are counted by Spark first; the Unicode normal form is
    computed once per distinct spelling.
    """
    occ = (log.select(F.explode(F.array("team", "opponent")).alias("name"))
           .where(F.col("name").isNotNull())
           .groupBy("name").agg(F.count(F.lit(1)).alias("n")))
    normed = occ.withColumn("normal_form", normal_form_udf("name"))
    # one aggregate: the usual spelling has most occurrences, ties to the smallest spelling
    g = normed.groupBy("normal_form").agg(
        F.array_sort(F.collect_list("name")).alias("spellings"),
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("k"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("name"))).alias("_u"))
    return g.where(F.col("k") >= 2).select("normal_form", "spellings", F.col("_u.name").alias("usual"), "occurrences")


def mirror_mismatches(log: DataFrame) -> DataFrame:
    """Current rows whose mirrored row is missing, ambiguous or disagrees."""
    cur = current_log(log, columns=["season", "game_date", "team", "opponent", "wins", "team_score",
                                    "opponent_score", "site"]).where(F.col("opponent") != OUTSIDE)
    for name, form in (("team", "_nt"), ("opponent", "_no")):
        cur = with_name_form(cur, name, form, lambda c: folded_udf(F.regexp_replace(strip(F.col(c)), r"(?U)\s+", " ")))
    m = cur.select(F.col("entry_id").alias("m_id"), F.col("game_date").alias("m_date"), F.col("season").alias("m_season"),
                   F.col("_nt").alias("m_nt"), F.col("_no").alias("m_no"), F.col("wins").alias("m_wins"),
                   F.col("team_score").alias("m_ts"), F.col("opponent_score").alias("m_os"), F.col("site").alias("m_site"))
    j = cur.join(m, (F.col("game_date") == F.col("m_date")) & (F.col("season") == F.col("m_season"))
                 & (F.col("_nt") == F.col("m_no")) & (F.col("_no") == F.col("m_nt"))
                 & (F.col("entry_id") != F.col("m_id")), "left")
    g = j.groupBy("entry_id", "season", "game_date", "team", "opponent", "wins", "team_score",
                  "opponent_score", "site").agg(
        F.count("m_id").alias("n"),
        F.min(F.struct("m_id", "m_wins", "m_ts", "m_os", "m_site")).alias("m"))
    opposite = F.col("wins").isNotNull() & F.col("m.m_wins").isNotNull() & ((F.col("wins") + F.col("m.m_wins")) == 1) \
        & F.col("wins").isin(0, 1)
    score_ok = (F.col("team_score") == F.col("m.m_os")) & (F.col("opponent_score") == F.col("m.m_ts"))
    score_ok = F.coalesce(score_ok, F.lit(False))
    s, ms = F.col("site"), F.col("m.m_site")
    site_ok = (s.isNull() | ms.isNull()
               | ((s == "home") & (ms == "away")) | ((s == "away") & (ms == "home"))
               | ((s == "neutral") & (ms == "neutral")))
    problem = (F.when(F.col("n") == 0, "no_mirror").when(F.col("n") > 1, "ambiguous")
               .when(~opposite, "result").when(~score_ok, "score").when(~site_ok, "site"))
    return g.select("entry_id", "season", "game_date", "team", "opponent", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def approx_distinct_opponents(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct opponent names per division and season."""
    return log.groupBy("division", "season").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("opponent", rsd).cast("double").alias("estimate"))


MARGIN_QS = [0.1, 0.5, 0.9, 0.99]


def approx_margin_percentiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate winning-margin percentiles per bracket round and for other games."""
    cur = current_log(log, columns=["round_name", "team_score", "opponent_score"]).where(
        F.col("team_score").isNotNull() & F.col("opponent_score").isNotNull())
    g = cur.select(F.coalesce("round_name", F.lit("none")).alias("group_name"),
                   F.abs(F.col("team_score") - F.col("opponent_score")).alias("margin"))
    agg = g.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("margin", F.array(*[F.lit(q) for q in MARGIN_QS]), accuracy).alias("vals"))
    return agg.select("group_name", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in MARGIN_QS]).alias("q"),
                                                          F.col("vals").alias("value"))), "n") \
        .select("group_name", "q", "n", F.col("value").cast("int").alias("value"))


def approx_top_names(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Names holding at least ``share`` of all name occurrences, with counts.

    Counts are exact: a grouped count with map-side combining is as cheap as
    a frequent-items sketch here, and exact counts meet every error bound.
    """
    occ = log.select(F.explode(F.array("team", "opponent")).alias("name"))
    total = log.select((F.count(F.lit(1)) * 2).alias("N")).scalar()
    counts = occ.groupBy("name").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.where(F.col("estimate") >= F.lit(share) * total).select(
        "name", "estimate", total.alias("total"))
