"""Stored tables after arrivals in parts equal one build over everything."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtside.operators.gamelog import current_log
from courtside.plans import ratings as R
from courtside.plans import training as TR
from courtside.plans import upkeep as U
from courtside.sources.tables import GAME_LOG, load
from courtside.streaming.pages import current_tables

CUT = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    """The smallest sample and made-up corrections: a bracket game moved to another season, one with the other winner, one that was no bracket game."""
    log, pages, aliases = (load(spark, f"{data_dir}/sf0.001", n) for n in ("game_log", "rating_pages", "name_aliases"))
    games = current_log(log).where("round_name is not null and wins is not null and season in (2010, 2012, 2014)").orderBy("entry_id")
    first = {s: games.where(F.col("season") == s).first().entry_id for s in (2010, 2012, 2014)}
    later = games.where(F.col("entry_id").isin(*first.values())).withColumn("recorded_at", F.lit(dt.datetime(2025, 8, 1)))
    of = F.col("entry_id")
    fixed = (later.withColumn("season", F.when(of == first[2010], 2011).otherwise(F.col("season")).cast("int"))
             .withColumn("wins", F.when(of == first[2012], 1 - F.col("wins")).otherwise(F.col("wins")))
             .withColumn("round_name", F.when(of != first[2014], F.col("round_name"))))
    return log, spark.createDataFrame(fixed.select(*GAME_LOG.names).collect(), GAME_LOG), pages, aliases


def test_arrivals_in_parts_equal_one_build(spark, inputs, tmp_path):
    log, fixed, pages, aliases = inputs
    root = str(tmp_path / "store")
    early, late = log.where(F.col("recorded_at") < CUT), log.where(F.col("recorded_at") >= CUT).unionByName(fixed)
    U.take_in(early, pages.where(F.col("fetched_at") < CUT), aliases, root)

    def files(season):
        return {p for p in Path(root, "model_games").glob(f"run=*/season={season}/*.parquet")}

    untouched = files(2016)
    assert untouched
    # a run that stopped before its ledger was written is repeated under the same number
    write = U.write_change
    with pytest.MonkeyPatch.context() as m:
        m.setattr(U, "write_change", lambda rows, table, run: write(rows, table, run) if not table.endswith("/ledger") else (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            U.take_in(late, pages.where(F.col("fetched_at") >= CUT), aliases, root)
    assert U.last_run(spark, root) == 1
    touched = U.take_in(late, pages.where(F.col("fetched_at") >= CUT), aliases, root)
    assert {2010, 2011, 2012, 2014, 2025} <= set(touched) and 2016 not in touched and files(2016) == untouched
    assert U.take_in(early, pages, aliases, root) == []

    whole = log.unionByName(fixed)
    ra, rb = R.ingest_ratings_a(pages, aliases).cache(), R.ingest_ratings_b(pages, aliases).cache()
    ratings = current_tables(spark, f"{root}/ratings")
    for got, want in ((ratings["A"], ra), (ratings["B"], rb), (U.read_seasons(spark, root, "model_games"), TR.build_model_games(whole, ra, rb)),
                      (U.read_seasons(spark, root, "unmatched_names"), TR.audit_unmatched_names(whole, ra, rb))):
        got = got.select(*want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    counts = U.changes_between(spark, root, 1, U.last_run(spark, root)).where("table_name = 'ingest_ratings_a' and season = 2025").first()
    assert counts.rows_before == 0 and counts.rows_after > 0
