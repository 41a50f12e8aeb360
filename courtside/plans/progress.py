"""Derived views of the current log: weekly activity and live bracket fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.plans.brackets import BRACKET, with_round_numbers
from courtside.session import cut_lineage


def weekly_division_activity(current: DataFrame) -> DataFrame:
    """Rows, decided and scored games and points per division and Monday-start week."""
    scored = F.col("team_score").isNotNull() & F.col("opponent_score").isNotNull()
    week = F.date_trunc("week", F.col("game_date").cast("timestamp")).cast("date")
    return current.groupBy("division", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("wins").alias("decided"),
        F.count(F.when(scored, 1)).alias("scored"),
        F.coalesce(F.sum(F.when(scored, (F.col("team_score") + F.col("opponent_score")).cast("long"))),
                   F.lit(0).cast("long")).alias("points"))


WEEK_KEY = ["division", "week_start"]
WEEKLY_SCHEMA = T.StructType([T.StructField("division", T.StringType()), T.StructField("week_start", T.DateType()),
                              T.StructField("rows", T.LongType()), T.StructField("decided", T.LongType()),
                              T.StructField("scored", T.LongType()), T.StructField("points", T.LongType())])
WEEK_MEASURES = ["rows", "decided", "scored", "points"]


def apply_weekly_delta(previous: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Weekly activity after replacing ``removed`` log rows by ``added`` ones.

    The activity measures are sums, so the new table is the old one plus the
    aggregate of the added rows minus that of the removed rows: work in
    proportion to the change, not to the log.  Weeks left with no rows drop out.
    """
    plus = weekly_division_activity(added)
    minus = weekly_division_activity(removed).select(*WEEK_KEY, *[(-F.col(m)).alias(m) for m in WEEK_MEASURES])
    allw = previous.select(*WEEK_KEY, *WEEK_MEASURES).unionByName(plus).unionByName(minus)
    out = allw.groupBy(*WEEK_KEY).agg(*[F.sum(m).cast("long").alias(m) for m in WEEK_MEASURES])
    return out.where(F.col("rows") > 0)


def apply_bracket_rows_delta(previous: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Current bracket rows after a change: drop replaced entries, keep new bracket rows.

    Bracket games are a small share of the log, so the live bracket fill is
    recomputed from this table rather than from the whole current log.
    """
    kept = previous.join(removed.select("entry_id"), "entry_id", "left_anti")
    return kept.unionByName(added.where(F.col("round_name").isNotNull()).select(*previous.columns))


def slot_results(current: DataFrame) -> DataFrame:
    """Actual winner per (division, season, round, unordered pair) when all rows agree."""
    rows = current.where(F.col("round_name").isNotNull() & F.col("wins").isNotNull())
    winner = F.when(F.col("wins") == 1, F.col("team")).otherwise(F.col("opponent"))
    r = rows.select(*BRACKET, "round_name", F.least("team", "opponent").alias("_a"),
                    F.greatest("team", "opponent").alias("_b"), winner.alias("_w"))
    g = r.groupBy(*BRACKET, "round_name", "_a", "_b").agg(F.min("_w").alias("_lo"), F.max("_w").alias("_hi"))
    return g.where(F.col("_lo") == F.col("_hi")).select(*BRACKET, "round_name", "_a", "_b", F.col("_lo").alias("winner"))


def live_bracket_progress(matchups: DataFrame, current: DataFrame) -> DataFrame:
    """Every bracket slot filled with the actual winners recorded so far.

    Round by round for all brackets at once: a slot's sides are the actual
    winners of its two feeder slots (null while unknown); its winner is the
    result the log records for those two sides in that round.
    """
    slots = cut_lineage(with_round_numbers(matchups))
    results = cut_lineage(slot_results(current))
    max_round = slots.agg(F.max("round_no")).first()[0] or 0

    def decide(s):
        # a slot is decided only once both sides are known
        known = F.col("team").isNotNull() & F.col("opponent").isNotNull()
        j = (s.withColumn("_a", F.when(known, F.least("team", "opponent")))
             .withColumn("_b", F.when(known, F.greatest("team", "opponent"))))
        j = j.join(results, [*BRACKET, "round_name", "_a", "_b"], "left")
        return j.drop("_a", "_b")

    cur = decide(slots.where(F.col("round_no") == 1))
    cur = cut_lineage(cur)
    out = [cur]
    for k in range(2, max_round + 1):
        feed = cur.groupBy(*BRACKET, ((F.col("matchup_id") + 1) / 2).cast("int").alias("matchup_id")).agg(
            F.max(F.when(F.col("matchup_id") % 2 == 1, F.col("winner"))).alias("team"),
            F.max(F.when(F.col("matchup_id") % 2 == 0, F.col("winner"))).alias("opponent"))
        nxt = slots.where(F.col("round_no") == k).drop("team", "opponent").join(feed, [*BRACKET, "matchup_id"], "left")
        cur = cut_lineage(decide(nxt))
        out.append(cur)
    allr = out[0]
    for o in out[1:]:
        allr = allr.unionByName(o, allowMissingColumns=True)
    return allr.select("division", "season", "round_name", "matchup_id", "team", "opponent", "winner")
