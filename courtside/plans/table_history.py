"""The game log and both ratings tables with their whole past.

Every recording of a log row and every usable page is stored once, by the batch
that brings it.  What a table held at some time follows from when its rows were
recorded or its pages fetched, not from when they arrived, so late, repeated and
unordered arrivals give the same past.  The list of pages is written last and
commits a batch: one that stopped before is not read, and the next overwrites it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from courtside.operators.aliases import apply_aliases
from courtside.operators.pages import ratings_a_rows, ratings_b_rows, usable
from courtside.plans.ratings import prepared_pages
from courtside.session import cut_lineage
from courtside.sources.changes import compact, last_change, read_changes, rows_of_groups, write_change
from courtside.sources.snapshots import latest_by_key
from courtside.sources.tables import GAME_LOG, RATING_PAGES
from courtside.streaming import pages as P
from courtside.streaming.game_log import LATEST

RECORDING = ["entry_id", "recorded_at"]
PAGES = T.StructType([RATING_PAGES[c] for c in ("source", "division", "season", "page_id", "fetched_at")])
SCHEMAS = {"game_log": GAME_LOG, "ratings_a": P.RATINGS_A_SCHEMA, "ratings_b": P.RATINGS_B_SCHEMA, "pages": PAGES}


def last_batch(spark: SparkSession, root: str) -> int:
    return last_change(spark, f"{root}/pages")


def stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Everything that committed batches brought to a table."""
    return read_changes(spark, f"{root}/{name}", SCHEMAS[name], last_batch(spark, root))


def take_in(rows: DataFrame, pages: DataFrame, aliases: DataFrame, root: str) -> bool:
    """Store the log rows and raw pages that are new; returns whether there were any."""
    spark = rows.sparkSession
    batch = last_batch(spark, root) + 1
    new = rows.dropDuplicates(RECORDING).join(stored(spark, root, "game_log").select(*RECORDING), RECORDING, "left_anti")
    new = cut_lineage(new.select(*GAME_LOG.names))
    unseen = pages.dropDuplicates(["page_id"]).join(stored(spark, root, "pages").select("page_id"), "page_id", "left_anti")
    good = usable(prepared_pages(unseen.select(*RATING_PAGES.names)))
    if new.isEmpty() and good.isEmpty():
        return False
    write_change(new, f"{root}/game_log", batch)
    for source, name, rows_of in (("A", "ratings_a", ratings_a_rows), ("B", "ratings_b", ratings_b_rows)):
        rated = apply_aliases(rows_of(good).withColumn("source", F.lit(source)), "label", aliases)
        write_change(rated.select(*SCHEMAS[name].names), f"{root}/{name}", batch)
    write_change(good.select(*PAGES.names), f"{root}/pages", batch)
    return True


def compact_all(spark: SparkSession, root: str) -> None:
    """Put what all batches brought into one piece per table; every past state stays."""
    for name, schema in SCHEMAS.items():
        compact(spark, f"{root}/{name}", schema, lambda rows: rows, last_batch(spark, root))


def game_log_at(spark: SparkSession, root: str, time: dt.datetime) -> DataFrame:
    """The current log as of just before ``time``."""
    return latest_by_key(stored(spark, root, "game_log").where(F.col("recorded_at") < time), *LATEST)


def ratings_at(spark: SparkSession, root: str, source: str, time: dt.datetime) -> DataFrame:
    """A publisher's ratings as of just before ``time``."""
    fetched = stored(spark, root, "pages").where((F.col("source") == source) & (F.col("fetched_at") < time))
    return rows_of_groups(stored(spark, root, f"ratings_{source.lower()}"), latest_by_key(fetched, *P.LATEST), "page_id")


def month_of(time: str) -> Column:
    """First day of the month in UTC, whatever the session's zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def log_changes(recordings: DataFrame) -> DataFrame:
    """(month, added, removed) of the current log; each new recording of an entry replaces the one before."""
    months = recordings.select("entry_id", month_of("recorded_at").alias("month")).distinct()
    months = months.withColumn("_first", F.min("month").over(Window.partitionBy("entry_id")))
    return months.groupBy("month").agg(F.count("*").alias("added"), F.count_if(F.col("month") > F.col("_first")).alias("removed"))


def ratings_changes(pages: DataFrame, ratings: DataFrame) -> DataFrame:
    """(month, added, removed) of a ratings table: rows of the page in use at each month's end against those of the page before."""
    ends = pages.groupBy(*P.KEY, month_of("fetched_at").alias("month")).agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    before = F.lag("page_id").over(Window.partitionBy(*P.KEY).orderBy("month"))
    swaps = ends.withColumn("_before", before).select("month", F.inline(F.array(
        F.struct(F.col("page_id"), F.lit(1).alias("step")), F.struct(F.col("_before").alias("page_id"), F.lit(-1).alias("step")))))
    content = [c for c in ratings.columns if c != "page_id"]
    # a row that both pages hold adds up to nothing
    net = swaps.join(ratings, "page_id").groupBy("month", *content).agg(F.sum("step").alias("net"))
    return net.groupBy("month").agg(F.sum(F.greatest("net", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("removed"))


def stored_table_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table at the end of each month in which it changed, and how many were added and removed."""
    pages = stored(spark, root, "pages")
    changes = {"game_log": log_changes(stored(spark, root, "game_log"))} | {
        name: ratings_changes(pages.where(F.col("source") == source), stored(spark, root, name)) for source, name in (("A", "ratings_a"), ("B", "ratings_b"))}
    log, a, b = (c.select(F.lit(name).alias("table_name"), "month", "added", "removed") for name, c in changes.items())
    so_far = Window.partitionBy("table_name").orderBy("month")
    return (log.unionByName(a).unionByName(b).where("added > 0 or removed > 0")
            .withColumn("rows", F.sum(F.col("added") - F.col("removed")).over(so_far)).select("table_name", "month", "rows", "added", "removed"))
