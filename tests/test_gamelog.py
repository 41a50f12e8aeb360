"""Log cleaning laws: current rows, contest keys, reproducible sampling."""

import datetime as dt

from pyspark.sql import functions as F

from courtside.operators.gamelog import KEY, current_games, current_log, one_row_per_key
from courtside.plans import gamelog as G
from courtside.sources.tables import GAME_LOG, load


def _row(eid, team, opp, wins, rec, date=dt.date(2020, 3, 1)):
    return (eid, 2020, date, team, opp, wins, None, None, None, None, 70, 60, None, "home", "L1",
            dt.datetime(2020, 3, 2) + dt.timedelta(hours=rec))


def test_latest_recording_wins_and_copies_collapse(spark):
    rows = [_row(1, "A", "B", 1, 0), _row(1, "A", "B", 0, 5), _row(1, "A", "B", 0, 5), _row(2, "B", "A", 1, 0)]
    cur = current_log(spark.createDataFrame(rows, GAME_LOG)).collect()
    assert sorted((r.entry_id, r.wins) for r in cur) == [(1, 0), (2, 1)]


def test_mirrored_rows_share_a_key(spark):
    rows = [_row(1, "A", "B", 1, 0), _row(2, "B", "A", 0, 0), _row(3, "C", "D", None, 0)]
    keys = G.contest_keys(spark.createDataFrame(rows, GAME_LOG)).collect()
    k = {r.entry_id: (r.winner, r.key_rows) for r in keys}
    assert k == {1: ("A", 2), 2: ("A", 2), 3: (None, None)}


def test_sampling_ignores_partitioning(spark, data_dir):
    log = load(spark, f"{data_dir}/sf0.001", "game_log")
    a = one_row_per_key(current_games(log), KEY, seed=3).select(*KEY, "entry_id")
    b = one_row_per_key(current_games(log.repartition(7, "team")), KEY, seed=3).select(*KEY, "entry_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    picked = a.join(current_log(log).select("entry_id", "team"), "entry_id").where(F.col("winner") == F.col("team"))
    share = picked.count() / a.count()
    assert 0.35 < share < 0.65


def test_hll_estimate_within_bound(spark, data_dir):
    log = load(spark, f"{data_dir}/sf0.01", "game_log")
    est = G.approx_distinct_opponents(log).toPandas().set_index(["division", "season"])
    exact = log.groupBy("division", "season").agg(F.countDistinct("opponent").alias("n")).toPandas() \
        .set_index(["division", "season"])
    rel = (est.estimate - exact.n).abs() / exact.n
    assert (rel <= 0.05).all()


def test_margin_percentiles_rank_bounds(spark, data_dir):
    log = load(spark, f"{data_dir}/sf0.01", "game_log")
    got = G.approx_margin_percentiles(log).toPandas()
    cur = current_log(log).where("team_score is not null and opponent_score is not null").select(
        F.coalesce("round_name", F.lit("none")).alias("g"), F.abs(F.col("team_score") - F.col("opponent_score")).alias("m")
    ).toPandas()
    for r in got.itertuples():
        m = cur[cur.g == r.group_name].m
        assert (m < r.value).sum() <= (r.q + 0.01) * r.n and (m <= r.value).sum() >= (r.q - 0.01) * r.n


def test_days_late_are_calendar_days_where_clocks_change(spark):
    # made-up row, recorded eight days after the game in a zone that skipped an hour in between
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = spark.sql("select 1L entry_id, 2024 season, date'2024-03-05' game_date, timestamp'2024-03-13 00:00:00' recorded_at")
        assert [r.lag_days for r in G.late_recorded_games(log).collect()] == [8]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_mirrored_names_match_after_case_folding(spark):
    # made-up game whose sides spell one name in different cases
    log = spark.sql("""select * from values
        (1L, 2024, date'2024-01-05', 'Straße', 'Alpha', 1, 70, 60, 'home', timestamp'2024-01-06 00:00:00'),
        (2L, 2024, date'2024-01-05', 'ALPHA', 'STRASSE', 0, 60, 70, 'away', timestamp'2024-01-06 00:00:00')
        as t(entry_id, season, game_date, team, opponent, wins, team_score, opponent_score, site, recorded_at)""")
    assert G.mirror_mismatches(log).count() == 0
