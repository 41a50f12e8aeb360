"""Cleaning of the contest log: current rows, contest keys and one row per game.

The log has one row per team per game.  A game between two listed teams shows
up twice (once from each side), rows may be exported twice, and entries may be
re-recorded later with corrections.  These operators reduce it step by step:

* :func:`current_log` keeps, per ``entry_id``, the latest recording.
* :func:`with_contest_key` gives each row the key ``(winner, game_date,
  season)`` that both mirrored rows of a game share.
* :func:`one_row_per_key` keeps one row per key, either pseudo-randomly (a
  seeded hash, so the choice never depends on partitioning or row order) or
  the row with the smallest ``entry_id``.

All of them are aggregations with map-side partial aggregation rather than
windows, so a hot key (one team, one date) is pre-reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["winner", "game_date", "season"]


def current_log(log: DataFrame, key: str = "entry_id", order: str = "recorded_at",
                columns: list[str] | None = None) -> DataFrame:
    """Latest recording per ``key``; identical copies collapse into one row.

    ``max`` over a struct led by ``order`` picks the latest row; rows equal in
    key and order are copies, so the rest of the struct never decides.
    ``columns`` limits the carried columns: Catalyst cannot prune fields out
    of the aggregate's struct, so callers name what they need and only those
    columns are read from the scan and shuffled.
    """
    if columns is not None:
        log = log.select(key, order, *[c for c in columns if c not in (key, order)])
    rest = [c for c in log.columns if c not in (key, order)]
    latest = F.max(F.struct(order, *rest)).alias("_r")
    return (log.groupBy(key).agg(latest)
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in log.columns if c != key])
            .select(*log.columns))


def winner_col(team: str = "team", opponent: str = "opponent", wins: str = "wins") -> Column:
    """The side that won: ``team`` when wins = 1, ``opponent`` when 0, else null."""
    return (F.when(F.col(wins) == 1, F.col(team))
            .when(F.col(wins) == 0, F.col(opponent)))


def with_contest_key(log: DataFrame) -> DataFrame:
    """Add ``winner``; with ``game_date`` and ``season`` it keys one game."""
    return log.withColumn("winner", winner_col())


def seeded_draw(seed: int, salt: str, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) fixed by ``seed``, ``salt`` and the columns.

    The first eight hex digits of an MD5 over the joined values, divided by
    2**32.  The same inputs give the same draw on any partitioning; different
    salts give independent draws for sampling, splitting and folds.
    """
    parts = [F.lit(str(seed)), F.lit(salt)] + [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\u0000")) for c in cols]
    hexed = F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8)
    return F.conv(hexed, 16, 10).cast("double") / F.lit(4294967296.0)


def one_row_per_key(rows: DataFrame, key: list[str], pick: str = "random", seed: int = 42,
                    count_as: str | None = "rows_in_key") -> DataFrame:
    """One row per ``key``; optionally count the rows sharing it.

    ``pick="random"`` keeps the row with the smallest seeded draw of its
    ``entry_id`` (ties on ``entry_id``), ``pick="smallest"`` the smallest
    ``entry_id``.  Either is a plain aggregate: partial results are combined
    before the shuffle, so a key with very many rows costs no more than others.
    """
    rest = [c for c in rows.columns if c not in key]
    if pick == "random":
        order = [seeded_draw(seed, "sample", "entry_id").alias("_o"), F.col("entry_id").alias("_e")]
    elif pick == "smallest":
        order = [F.col("entry_id").alias("_o")]
    else:
        raise ValueError(f"unknown pick {pick!r}")
    aggs = [F.min(F.struct(*order, *rest)).alias("_r")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(*key).agg(*aggs)
    cols = [*key] + ([count_as] if count_as else []) + [F.col(f"_r.{c}").alias(c) for c in rest]
    return out.select(*cols)


def current_games(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current rows with a known result, each with its contest key."""
    cols = None if columns is None else list(dict.fromkeys([*columns, "team", "opponent", "wins", "game_date", "season"]))
    return with_contest_key(current_log(log, columns=cols)).where(F.col("wins").isNotNull())
