"""Past states of the tables, and what is built from them, against plain builds over the rows of the time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.operators.gamelog import KEY, current_log
from courtside.plans import ratings as R
from courtside.plans import table_history as H
from courtside.session import cut_lineage
from courtside.sources.tables import GAME_LOG, RATING_PAGES, load


def text_rows(df, without=()):
    cols = sorted(c for c in df.columns if c not in without)
    return sorted(map(str, df.select(*cols).collect()))


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    """The smallest sample, with made-up corrections of bracket games and made-up later fetches of pages."""
    log, pages, aliases = (load(spark, f"{data_dir}/sf0.001", n) for n in ("game_log", "rating_pages", "name_aliases"))
    games = current_log(log).where("round_name is not null and wins is not null and season between 2005 and 2009")
    fixed = games.where("entry_id % 3 = 0").withColumns({
        "recorded_at": F.make_timestamp(F.col("season") + 2, F.lit(5), F.lit(1), F.lit(0), F.lit(0), F.lit(0)), "wins": (1 - F.col("wins")).cast("int"),
        "round_name": F.when(F.col("entry_id") % 2 == 0, F.col("round_name"))})
    again = pages.where("season in (2006, 2014) and http_status = 200").withColumns({
        "page_id": F.col("page_id") + 1_000_000, "fetched_at": F.col("fetched_at") + F.expr("interval 40 days"), "html": F.regexp_replace("html", r"(\d)\.3", r"$1.4")})
    log = log.unionByName(fixed.select(*GAME_LOG.names))
    pages = pages.unionByName(again.select(*RATING_PAGES.names))
    return cut_lineage(log), cut_lineage(pages), aliases


def test_history_equals_builds_at_each_month_end(spark, inputs, tmp_path):
    log, pages, aliases = inputs
    root = str(tmp_path / "store")
    odd = F.pmod(F.xxhash64("recorded_at"), F.lit(2)) == 1
    assert H.take_in(log.where(odd), pages.where("page_id % 2 = 1"), aliases, root)
    # a batch that stopped before its pages were written is not read, and compacting leaves it out
    H.write_change(log.limit(5), f"{root}/game_log", 2)
    H.compact_all(spark, root)
    assert H.take_in(log, pages, aliases, root)
    history = H.stored_table_history(spark, root).orderBy("table_name", "month").collect()
    H.compact_all(spark, root)
    assert not H.take_in(log.where(odd), pages, aliases, root)
    assert H.stored_table_history(spark, root).orderBy("table_name", "month").collect() == history

    typed = R.prepared_pages(pages)
    builds = {"game_log": lambda t: current_log(log.where(F.col("recorded_at") < t)),
              "ratings_a": lambda t: R.ingest_ratings_a(typed.where(F.col("fetched_at") < t), aliases),
              "ratings_b": lambda t: R.ingest_ratings_b(typed.where(F.col("fetched_at") < t), aliases)}
    states = {"game_log": H.game_log_at, "ratings_a": lambda s, r, t: H.ratings_at(s, r, "A", t), "ratings_b": lambda s, r, t: H.ratings_at(s, r, "B", t)}
    for name, build in builds.items():
        months = [h for h in history if h.table_name == name]
        assert months[-1].rows == build(dt.datetime(2100, 1, 1)).count()
        replaced = [h for h in months if h.removed]
        assert replaced
        for h in replaced[:2]:
            begin = dt.datetime(h.month.year, h.month.month, 1)
            end = dt.datetime(h.month.year + h.month.month // 12, h.month.month % 12 + 1, 1)
            before, after = (set(text_rows(build(t), without=["page_id"])) for t in (begin, end))
            assert (h.rows, h.added, h.removed) == (len(after), len(after - before), len(before - after))
            assert text_rows(states[name](spark, root, end)) == text_rows(build(end))
