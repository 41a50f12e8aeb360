"""Keep all stored tables up to date with what arrives, season by season.

A run takes in new log rows and new pages.  The log and the ratings are kept by
their changes; the training table and the list of unrated names are kept per
season, and only the seasons that a change can reach are built again: those of
bracket rows that were added, corrected or moved (the season they left included)
and those of ratings that changed.

A ledger names, for each table and season, the run whose files hold it.  Its row
is written last and so commits the whole run: a run that stops before is not
seen, and the next one takes its number and writes the same files again.  Rows
and pages that were taken in before change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.plans import brackets as B
from courtside.plans import training as TR
from courtside.session import cut_lineage
from courtside.sources.changes import (compact, current_rows, is_outweighed, last_change, read_changes, upsert_latest,
                                       without_replaced, write_change)
from courtside.sources.snapshots import latest_by_key
from courtside.sources.tables import GAME_LOG
from courtside.streaming.game_log import LATEST
from courtside.streaming.pages import current_tables, merge_pages

LEDGER = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("season", T.IntegerType()),
                       T.StructField("run", T.IntegerType()), T.StructField("rows", T.LongType())])
SEASON_TABLES = ["model_games", "unmatched_names"]


def last_run(spark: SparkSession, root: str) -> int:
    return last_change(spark, f"{root}/ledger")


def bracket_rows(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """Current log rows of bracket games."""
    return current_rows(spark, f"{root}/bracket_rows", GAME_LOG, *LATEST, until).where("round_name is not null")


def season_files(spark: SparkSession, root: str, name: str, until: int | None = None) -> DataFrame:
    """(season, run, rows) of a table's seasons that hold rows."""
    ledger = read_changes(spark, f"{root}/ledger", LEDGER, until).where(F.col("table_name") == name)
    return latest_by_key(ledger, ["table_name", "season"], ["run"]).where("rows > 0").drop("table_name")


def read_seasons(spark: SparkSession, root: str, name: str, until: int | None = None) -> DataFrame:
    """One of ``SEASON_TABLES`` as it stands now or stood after run ``until``."""
    folder = f"{root}/{name}"
    paths = [f"{folder}/run={r.run}/season={r.season}" for r in season_files(spark, root, name, until).collect()]
    if not paths:
        raise FileNotFoundError(f"no season is stored in {folder}")
    return spark.read.option("basePath", folder).parquet(*paths).drop("run")


def take_in(rows: DataFrame, pages: DataFrame, aliases: DataFrame, root: str) -> list[int]:
    """Take new log rows and raw pages into the stored tables under ``root``; returns the seasons built again.

    Both may hold rows taken in before, corrections and late arrivals in any
    order.  The number of seasons is small at any size; nothing else reaches the
    Spark driver.
    """
    spark = rows.sparkSession
    run = last_run(spark, root) + 1
    new_pages = merge_pages(pages, aliases, f"{root}/ratings", run)
    added, replaced = upsert_latest(rows, f"{root}/game_log", *LATEST, version=run)
    # a row that was a bracket game and is none any more must replace the old one
    left = replaced.where("round_name is not null")
    in_brackets = added.join(left.select("entry_id", F.lit(True).alias("_was")), "entry_id", "left").where("round_name is not null or _was").select(*GAME_LOG.names)
    in_brackets = write_change(in_brackets, f"{root}/bracket_rows", run)
    touched = in_brackets.select("season").union(left.select("season")).union(new_pages.select("season")).distinct()
    seasons = sorted(r.season for r in touched.collect())
    if not seasons:
        write_change(spark.createDataFrame([], LEDGER), f"{root}/ledger", run)
        return []
    ratings = current_tables(spark, f"{root}/ratings", run)
    here = F.col("season").isin(seasons)
    log = cut_lineage(bracket_rows(spark, root, run).where(here))
    ra, rb = (cut_lineage(ratings[s].where(here)) for s in "AB")
    built = {"model_games": TR.build_model_games(log, ra, rb), "unmatched_names": TR.audit_unmatched_names(log, ra, rb)}
    counts = []
    for name in SEASON_TABLES:
        path = f"{root}/{name}/run={run}"
        built[name].repartition("season").write.mode("overwrite").partitionBy("season").parquet(path)
        stored = spark.read.schema(built[name].schema).parquet(path).groupBy("season").agg(F.count("*").alias("rows"))
        # a season left without rows is noted too, so that its old files are no longer read
        counts.append(touched.join(stored, "season", "left").select(F.lit(name).alias("table_name"), "season", F.lit(run).alias("run"), F.coalesce("rows", F.lit(0)).alias("rows")))
    write_change(counts[0].unionByName(counts[1]), f"{root}/ledger", run)
    if is_outweighed(spark, f"{root}/game_log"):
        compact(spark, f"{root}/game_log", GAME_LOG, without_replaced(*LATEST))
    return seasons


def refit_and_predict(spark: SparkSession, root: str, matchups: DataFrame, entrants: DataFrame) -> DataFrame:
    """Fit the win model on the stored training table and play out the latest season's brackets; both are stored."""
    target = matchups.agg(F.max("season")).first()[0]
    run = last_run(spark, root)
    rows = cut_lineage(TR.training_rows(read_seasons(spark, root, "model_games"), target))
    fitted = TR.fit_win_model(rows)
    write_change(TR.weights_frame(spark, fitted), f"{root}/model_weights", run)
    ratings = current_tables(spark, f"{root}/ratings", run)
    of_target = F.col("season") == target
    results, _ = B.resolve(matchups.where(of_target), entrants.where(of_target), cut_lineage(ratings["A"].where(of_target)),
                           cut_lineage(ratings["B"].where(of_target)), *TR.model_dict(fitted))
    return write_change(results.select(*B.RESULT_COLUMNS), f"{root}/predicted_brackets", run)


def season_counts(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """(table_name, season, rows) of every stored table; training games count once however many ratings they match."""
    ratings = current_tables(spark, f"{root}/ratings", until)
    tables = {"ingest_ratings_a": ratings["A"], "ingest_ratings_b": ratings["B"],
              "build_model_games": read_seasons(spark, root, "model_games", until).select(*TR.KEY).distinct(),
              "audit_unmatched_names": read_seasons(spark, root, "unmatched_names", until)}
    counts = [t.groupBy("season").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "season", "rows") for name, t in tables.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])


def changes_between(spark: SparkSession, root: str, earlier: int, later: int) -> DataFrame:
    """Rows per stored table and season after two runs, seasons that have rows at either."""
    before, after = (season_counts(spark, root, run).withColumnRenamed("rows", name) for run, name in ((earlier, "rows_before"), (later, "rows_after")))
    return before.join(after, ["table_name", "season"], "full").select(
        "table_name", "season", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after")))
