"""Consistency checks between the log, the ratings, the entrants and the brackets.

Reports that compare one source with another: published records against
logged results, brackets against entrants and logged bracket games, the two
publishers' orderings, and rating pages fetched after a bracket began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.operators.gamelog import current_log
from courtside.plans.brackets import BRACKET, with_round_numbers


def rating_leakage_check(latest_pages: DataFrame, log: DataFrame) -> DataFrame:
    """Chosen pages fetched at or after 00:00 UTC of their season's first bracket day."""
    first = (current_log(log, columns=["division", "season", "game_date", "round_name"])
             .where(F.col("round_name").isNotNull())
             .groupBy("division", "season").agg(F.min("game_date").alias("first_bracket_date")))
    j = latest_pages.join(first, ["division", "season"], "left")
    leak = F.when(F.col("first_bracket_date").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.col("fetched_at") >= F.timestamp_seconds(F.unix_date("first_bracket_date") * 86400))
    return j.select("source", "division", "season", "page_id", "fetched_at", "first_bracket_date", leak.alias("leak"))


def bracket_shape_check(matchups: DataFrame, entrants: DataFrame) -> DataFrame:
    """Per bracket: whether rounds, slot ids and filled sides have the assumed shape.

    Checks run on per-round aggregates (a handful of rows per bracket): slot
    counts n/2, n/4, ..., 1 for n entrants (a power of two, at least 2); ids 1
    to the slot count, each once; sides given in the first round only.
    """
    slots = with_round_numbers(matchups)
    per_round = slots.groupBy(*BRACKET, "round_name", "round_no", "round_slots").agg(
        F.count_distinct("matchup_id").alias("_ids"), F.min("matchup_id").alias("_lo"),
        F.max("matchup_id").alias("_hi"),
        F.count(F.when(F.col("team").isNotNull() & F.col("opponent").isNotNull(), 1)).alias("_both"),
        F.count(F.when(F.col("team").isNotNull() | F.col("opponent").isNotNull(), 1)).alias("_any"))
    ent = entrants.groupBy(*BRACKET).agg(F.count(F.lit(1)).alias("entrants"))
    j = per_round.join(ent, BRACKET, "left").withColumn("entrants", F.coalesce("entrants", F.lit(0)))
    n = F.col("entrants")
    expected = (n / F.pow(F.lit(2), F.col("round_no"))).cast("double")
    is_pow2 = (n >= 2) & ((n.cast("long").bitwiseAND(n.cast("long") - 1)) == 0)
    j = j.withColumn("_size_ok", is_pow2 & (F.col("round_slots").cast("double") == expected))
    j = j.withColumn("_ids_ok", (F.col("_ids") == F.col("round_slots")) & (F.col("_lo") == 1)
                     & (F.col("_hi") == F.col("round_slots")))
    j = j.withColumn("_sides_ok", F.when(F.col("round_no") == 1, F.col("_both") == F.col("round_slots"))
                     .otherwise(F.col("_any") == 0))
    g = j.groupBy(*BRACKET).agg(
        F.count(F.lit(1)).alias("rounds"), F.sum("round_slots").alias("slots"), F.first("entrants").alias("entrants"),
        F.max("round_no").alias("_nrounds"),
        F.bool_and("_size_ok").alias("_s"), F.bool_and("_ids_ok").alias("_i"), F.bool_and("_sides_ok").alias("_d"))
    # the rounds must run down to a single final: n / 2**rounds == 1
    size_ok = F.col("_s") & (F.col("entrants").cast("double") == F.pow(F.lit(2), F.col("_nrounds")))
    problem = F.when(~size_ok, "size").when(~F.col("_i"), "ids").when(~F.col("_d"), "sides")
    return g.select(*BRACKET, F.col("rounds").cast("long").alias("rounds"), F.col("slots").cast("long").alias("slots"),
                    F.col("entrants").cast("long").alias("entrants"), problem.isNull().alias("ok"),
                    problem.alias("problem"))


def record_reconciliation(ratings_a: DataFrame, log: DataFrame) -> DataFrame:
    """Published W-L of each source A row against the logged results."""
    rec = current_log(log, columns=["division", "season", "team", "wins"]).groupBy("division", "season", "team").agg(
        F.count(F.when(F.col("wins") == 1, 1)).alias("log_wins"),
        F.count(F.when(F.col("wins") == 0, 1)).alias("log_losses"),
        F.count(F.when(F.col("wins").isNull(), 1)).alias("unknown"))
    j = ratings_a.join(rec, ["division", "season", "team"], "left")
    lw, ll = F.coalesce("log_wins", F.lit(0)), F.coalesce("log_losses", F.lit(0))
    differs = ~(F.col("wins").eqNullSafe(lw) & F.col("losses").eqNullSafe(ll))
    return j.select("page_id", "position", "division", "season", "team", F.col("wins").alias("page_wins"),
                    F.col("losses").alias("page_losses"), lw.alias("log_wins"), ll.alias("log_losses"),
                    F.coalesce("unknown", F.lit(0)).alias("unknown"), differs.alias("differs"))


def entrant_consistency(entrants: DataFrame, matchups: DataFrame, log: DataFrame) -> DataFrame:
    """Disagreements between brackets, entrants and logged bracket games."""
    slots = with_round_numbers(matchups).where(F.col("round_no") == 1)
    sides = slots.select(*BRACKET, "matchup_id", F.explode(F.array("team", "opponent")).alias("team")).where(F.col("team").isNotNull())
    in_slots = sides.groupBy(*BRACKET, "team").agg(F.count_distinct("matchup_id").alias("n"))
    ent = entrants.select(*BRACKET, "team", "seed", "rpi").distinct()
    not_entrant = in_slots.join(ent, [*BRACKET, "team"], "left_anti").select(*BRACKET, "team", F.lit("not_entrant").alias("issue"), F.lit(1).cast("long").alias("rows"))
    with_n = ent.join(in_slots, [*BRACKET, "team"], "left")
    missing = with_n.where(F.col("n").isNull()).select(*BRACKET, "team", F.lit("missing").alias("issue"), F.lit(1).cast("long").alias("rows"))
    twice = with_n.where(F.col("n") >= 2).select(*BRACKET, "team", F.lit("twice").alias("issue"), F.lit(1).cast("long").alias("rows"))
    games = current_log(log, columns=["division", "season", "team", "seed", "rpi", "round_name"]).where(
        F.col("round_name").isNotNull()).select(
        *BRACKET, "team", F.col("seed").alias("g_seed"), F.col("rpi").alias("g_rpi"))
    gj = ent.join(games, [*BRACKET, "team"])
    mism = gj.groupBy(*BRACKET, "team").agg(
        F.count(F.when(F.col("g_seed").isNotNull() & (F.col("g_seed") != F.col("seed")), 1)).alias("seed_rows"),
        F.count(F.when(F.col("g_rpi").isNotNull() & (F.col("g_rpi") != F.col("rpi")), 1)).alias("rpi_rows"))
    seed = mism.where(F.col("seed_rows") > 0).select(*BRACKET, "team", F.lit("seed_mismatch").alias("issue"), F.col("seed_rows").alias("rows"))
    rpi = mism.where(F.col("rpi_rows") > 0).select(*BRACKET, "team", F.lit("rpi_mismatch").alias("issue"), F.col("rpi_rows").alias("rows"))
    return not_entrant.unionByName(missing).unionByName(twice).unionByName(seed).unionByName(rpi)


def conference_strength(ratings_a: DataFrame, entrants: DataFrame) -> DataFrame:
    """Per (division, season, conf): teams, mean and best margin, mean rank, entrants."""
    ent = entrants.select(*BRACKET, "team").distinct().withColumn("_e", F.lit(1))
    j = ratings_a.join(ent, [*BRACKET, "team"], "left")
    return j.groupBy("division", "season", "conf").agg(
        F.count(F.lit(1)).alias("teams"), F.avg("adj_em").alias("mean_adj_em"), F.max("adj_em").alias("best_adj_em"),
        F.avg("rank").alias("mean_rank"), F.count("_e").alias("entrants"))


def source_rank_agreement(ratings_a: DataFrame, ratings_b: DataFrame) -> DataFrame:
    """Spearman correlation of the publishers' ranks per (division, season).

    Average ranks for ties are computed with windows partitioned by
    (division, season), which hold one row per rated team.
    """
    keys = ["division", "season", "team"]
    a = ratings_a.groupBy(*keys).agg(F.count(F.lit(1)).alias("_na"), F.first("rank").alias("a_rank"))
    b = ratings_b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nb"), F.first("predictor_rank").alias("b_rank"))
    counts = (ratings_a.groupBy(*BRACKET).agg(F.count(F.lit(1)).alias("a_rows"))
              .join(ratings_b.groupBy(*BRACKET).agg(F.count(F.lit(1)).alias("b_rows")), BRACKET, "full"))
    m = a.where(F.col("_na") == 1).join(b.where(F.col("_nb") == 1), keys)
    matched = m.groupBy(*BRACKET).agg(F.count(F.lit(1)).alias("matched"))
    m = m.where(F.col("a_rank").isNotNull() & F.col("b_rank").isNotNull())
    w = Window.partitionBy(*BRACKET)

    def avg_rank(c):
        lower = F.rank().over(w.orderBy(c))
        ties = F.count(F.lit(1)).over(Window.partitionBy(*BRACKET, c))
        return lower + (ties - 1) / 2.0

    m = m.withColumn("ra", avg_rank("a_rank")).withColumn("rb", avg_rank("b_rank"))
    g = m.groupBy(*BRACKET).agg(F.count(F.lit(1)).alias("_ranked"), F.corr("ra", "rb").alias("_rho"),
                                F.max(F.abs(F.col("a_rank") - F.col("b_rank"))).alias("max_gap"),
                                F.stddev_pop("ra").alias("_sa"), F.stddev_pop("rb").alias("_sb"))
    out = counts.join(matched, BRACKET, "left").join(g, BRACKET, "left")
    rho = F.when((F.coalesce("_ranked", F.lit(0)) >= 3) & (F.col("_sa") > 0) & (F.col("_sb") > 0), F.col("_rho"))
    return out.select(*BRACKET, F.coalesce("a_rows", F.lit(0)).alias("a_rows"), F.coalesce("b_rows", F.lit(0)).alias("b_rows"),
                      F.coalesce("matched", F.lit(0)).alias("matched"), rho.alias("rho"), F.col("max_gap").cast("int").alias("max_gap"))


def team_season_panel(ratings_a: DataFrame, ratings_b: DataFrame, standings: DataFrame, entrants: DataFrame) -> DataFrame:
    """One wide row per (division, season, team) across ratings, log record and seed."""
    keys = ["division", "season", "team"]

    def one(df, cols, tag):
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"_{tag}"), *[F.first(c).alias(c) for c in cols])
        return g.select(*keys, f"_{tag}", *[F.when(F.col(f"_{tag}") == 1, F.col(c)).alias(c) for c in cols])

    a = one(ratings_a, ["rank", "adj_em"], "a")
    b = one(ratings_b, ["predictor", "predictor_rank"], "b")
    s = one(standings, ["wins", "losses"], "s")
    e = one(entrants, ["seed"], "e")
    teams = a.select(*keys).unionByName(b.select(*keys)).unionByName(s.select(*keys)).distinct()
    j = teams.join(a, keys, "left").join(b, keys, "left").join(s, keys, "left").join(e, keys, "left")
    dup = (F.coalesce("_a", F.lit(0)) >= 2) | (F.coalesce("_b", F.lit(0)) >= 2) | (F.coalesce("_s", F.lit(0)) >= 2)
    return j.select(*keys, "rank", "adj_em", "predictor", "predictor_rank", "wins", "losses", "seed",
                    F.col("_a").isNotNull().alias("in_a"), F.col("_b").isNotNull().alias("in_b"),
                    F.col("_s").isNotNull().alias("in_log"), dup.alias("dup"))


A_DRIFT = ["rank", "wins", "losses", "adj_em", "adj_o", "adj_d", "adj_t", "luck", "opp_adj_em", "opp_o", "opp_d",
           "ncsos_adj_em"]
B_DRIFT = ["rating", "wins", "losses", "win_tier1", "loss_tier1", "win_tier2", "loss_tier2", "predictor", "predictor_rank"]


def rating_drift_by_season(ratings_a: DataFrame, ratings_b: DataFrame) -> DataFrame:
    """Per (source, field, season): count, mean, sample stddev, min and max."""
    def long(df, source, fields):
        return df.select("season", F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("v")) for f in fields])).alias("x")) \
            .select(F.lit(source).alias("source"), "season", "x.*")
    v = long(ratings_a, "A", A_DRIFT).unionByName(long(ratings_b, "B", B_DRIFT))
    return v.groupBy("source", "field", "season").agg(
        F.count("v").alias("rows"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))


RATING_QS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_rating_quantiles(ratings_a: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate adj_em quantiles per season (Greenwald-Khanna summary per season)."""
    r = ratings_a.where(F.col("adj_em").isNotNull())
    qs = F.array(*[F.lit(q) for q in RATING_QS])
    g = r.groupBy("season").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("adj_em", qs, accuracy).alias("vals"))
    return g.select("season", F.inline(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value"))), "n") \
        .select("season", "q", "n", "value")


def bracket_backtest(picks: DataFrame, log: DataFrame) -> DataFrame:
    """First-round picks against the winners recorded in the log, per season."""
    rows = current_log(log, columns=["division", "season", "round_name", "team", "opponent", "wins"]).where(
        F.col("round_name").isNotNull() & F.col("wins").isNotNull())
    winner = F.when(F.col("wins") == 1, F.col("team")).otherwise(F.col("opponent"))
    rows = rows.select("division", "season", "round_name", F.least("team", "opponent").alias("_a"),
                       F.greatest("team", "opponent").alias("_b"), winner.alias("_w"))
    actual = rows.groupBy("division", "season", "round_name", "_a", "_b").agg(
        F.min("_w").alias("_wmin"), F.max("_w").alias("_wmax"))
    actual = actual.where(F.col("_wmin") == F.col("_wmax")).select(
        "division", "season", "round_name", "_a", "_b", F.col("_wmin").alias("actual"))
    p = picks.withColumn("_a", F.least("team", "opponent")).withColumn("_b", F.greatest("team", "opponent"))
    j = p.join(actual, ["division", "season", "round_name", "_a", "_b"], "left")
    g = j.groupBy("season").agg(F.count(F.lit(1)).alias("picked"), F.count("actual").alias("with_result"),
                                F.count(F.when(F.col("winner") == F.col("actual"), 1)).alias("correct"))
    return g.withColumn("accuracy", F.when(F.col("with_result") > 0, F.col("correct") / F.col("with_result")))
