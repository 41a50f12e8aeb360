"""Round trips: made-up ratings rendered as pages, parsed back by the Spark job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.operators import pages as P
from courtside.operators.pages import typed_pages
from courtside.plans import ratings as R
from courtside.sources.tables import NAME_ALIASES, RATING_PAGES
from tests.pages_render import render_a, render_b

A_ROWS = [
    {"rank": 1, "label": "Alpha St.", "conf": "East", "seed": 1, "wins": 31, "losses": 3,
     "stats": ["+32.15", "116.5", "84.4", "59.4", "+.032", "+9.9", "110.1", "100.2", "-1.5"]},
    {"rank": 2, "label": "Beta A&amp;M", "conf": "West", "seed": 2, "wins": 28, "losses": 5,
     "stats": ["+20.01", "110.0", "90.0", "65.0", "-.010", "-3.2", "105.0", "101.0", "+2.0"]},
]
B_ROWS = [
    {"rank": 7, "label": "Beta A&amp;M", "rating": 91.2, "wins": 28, "losses": 5, "sched": "78.5",
     "sched_rank": 12, "w1": 4, "l1": 2, "w2": 9, "l2": 3, "pred": 90.7, "pred_rank": 6},
    {"rank": 8, "label": "Gamma Lutheran Col", "rating": 88.0, "wins": 20, "losses": 10, "sched": "70.1",
     "sched_rank": 40, "w1": 1, "l1": 5, "w2": 3, "l2": 3, "pred": 87.5, "pred_rank": 9},
]


def _pages(spark, rows):
    t = dt.datetime(2020, 3, 1)
    data = [(i + 1, src, "L1", season, f"u{i}", t + dt.timedelta(hours=i), status, html)
            for i, (src, season, status, html) in enumerate(rows)]
    return spark.createDataFrame(data, RATING_PAGES)


def _aliases(spark):
    # made-up alias rows: one plain, one chain, one conflicting pair
    rows = [("A", "Alpha St.", "Alpha State"), ("B", "Gamma Lutheran Col", "Gamma Lutheran College"),
            ("A", "Beta A&M", "Beta X"), ("A", "Beta A&M", "Beta Y")]
    return spark.createDataFrame(rows, NAME_ALIASES)


def test_source_a_round_trip(spark):
    pages = _pages(spark, [("A", 2018, 200, render_a(A_ROWS))])
    got = R.ingest_ratings_a(pages, _aliases(spark)).orderBy("position").collect()
    assert [r.team for r in got] == ["Alpha State", "Beta A&M"]  # conflicting alias not applied
    a = got[0]
    assert (a.rank, a.wins, a.losses, a.conf) == (1, 31, 3, "East")
    assert a.adj_em == pytest.approx(32.15) and a.luck == pytest.approx(0.032)
    assert a.ncsos_adj_em == pytest.approx(-1.5)


@pytest.mark.parametrize("season", [2010, 2014, 2019])
def test_source_b_round_trip_every_layout(spark, season):
    pages = _pages(spark, [("B", season, 200, render_b(B_ROWS, season))])
    got = R.ingest_ratings_b(pages, _aliases(spark)).orderBy("position").collect()
    assert [r.team for r in got] == ["Beta A&M", "Gamma Lutheran College"]
    b = got[0]
    assert (b.rating, b.wins, b.losses, b.sched, b.sched_rank) == (91.2, 28, 5, "78.5(", "12)")
    assert (b.win_tier1, b.loss_tier1, b.win_tier2, b.loss_tier2) == (4, 2, 9, 3)
    assert (b.predictor, b.predictor_rank) == (90.7, 6)


def test_quarantine_reasons_and_latest_page(spark):
    extra = dict(A_ROWS[0], stats=A_ROWS[0]["stats"] + ["7"])
    cut = render_b(B_ROWS, 2016)
    stop = "Gamma Lutheran Col =</font>"
    cut = cut[:cut.index(stop) + len(stop)] + "</pre></div>"  # page cut off right after an anchor
    rows = [("A", 2018, 503, None), ("A", 2018, 200, render_a([extra])), ("A", 2018, 200, "<html></html>"),
            ("B", 2016, 200, cut), ("A", 2018, 200, render_a(A_ROWS)), ("A", 2018, 200, render_a(A_ROWS[:1]))]
    pages = _pages(spark, rows)
    q = {r.page_id: r.reason for r in R.quarantine_malformed_pages(pages).collect()}
    assert q == {1: "fetch_failed", 2: "bad_shape", 3: "empty", 4: "bad_shape"}
    latest = R.latest_page_per_source_season(pages).collect()
    assert [(r.source, r.page_id, r.fetches, r.usable) for r in latest] == [("A", 6, 5, 2)]


def test_numeric_inference(spark):
    pages = _pages(spark, [("A", 2018, 200, render_a(A_ROWS))])
    kinds = {(r.field): r.kind for r in R.infer_numeric_columns(pages).collect()}
    assert kinds["rank"] == "int" and kinds["luck"] == "double" and kinds["wl"] == "string"


def test_text_nodes_paths(spark):
    pages = _pages(spark, [("A", 2018, 200, render_a(A_ROWS)), ("B", 2014, 200, render_b(B_ROWS, 2014)),
                           ("B", 2014, 404, None)])
    rows = {(r.page_id, r.path): r.nodes for r in R.page_text_nodes(pages).collect()}
    assert set(rows) == {(1, "cells"), (1, "links"), (2, "runs")}
    assert rows[(1, "links")] == ["Alpha St.", "East", "Beta A&M", "West"]
    assert rows[(2, "runs")][1].startswith("&nbsp")


def test_records_keep_raw_text(spark):
    pages = _pages(spark, [("A", 2018, 200, render_a(A_ROWS)), ("B", 2012, 200, render_b(B_ROWS, 2012))])
    a = R.source_a_records(pages).orderBy("position").first()
    assert (a.rank_text, a.wl_text, a.stats[4], a.team_label) == ("1", "31-3", "+.032", "Alpha St.")
    b = R.source_b_records(pages).orderBy("position").collect()
    assert [r.layout for r in b] == ["to2013", "to2013"] and len(b[0].nodes) == 6
    typed = typed_pages(pages).where(F.col("source") == "B").select(F.col("b_typed")[0]["label"]).first()[0]
    assert typed == "Beta A&M"


def test_fetch_on_executors_and_saved_files(spark, tmp_path):
    from courtside.sources.fetch import fetch_from_archive, fetch_pages, page_manifest, read_saved_pages
    divisions = spark.createDataFrame([("L1",), ("L2",)], "division string")
    manifest = page_manifest(divisions, 2019, 2020)
    assert manifest.count() == 8
    # a made-up fetcher standing in for HTTP: even seasons answer, odd ones fail
    got = fetch_pages(manifest, lambda url: (200, "<td>1</td>") if "2020" in url else (503, None)).collect()
    assert sorted((r.season, r.http_status) for r in got) == [(2019, 503)] * 4 + [(2020, 200)] * 4
    archive = _pages(spark, [("A", 2019, 200, "<p>x</p>")]).withColumn(
        "url", F.lit("https://ratings-a.example/index.php?y=2019&div=L1"))
    hits = fetch_from_archive(manifest, archive).where(F.col("html").isNotNull()).collect()
    assert [(r.source, r.division, r.season) for r in hits] == [("A", "L1", 2019)]
    folder = tmp_path / "2019"
    folder.mkdir()
    (folder / "div=L7.html").write_bytes("<td>café</td>".encode() + b"\xff")
    saved = read_saved_pages(spark, str(tmp_path / "*" / "*.html"), "A", season_regex=r"/(\d{4})/").first()
    assert (saved.division, saved.season, saved.http_status) == ("L7", 2019, 200)
    assert saved.html.startswith("<td>café</td>")


def test_pages_of_one_row_group_are_walked_by_many_small_tasks(spark, tmp_path, monkeypatch):
    """However many splits the scan gives such a file, one of them holds all its pages."""
    monkeypatch.setattr(P, "PAGES_PER_TASK", 5)
    html = F.concat(F.lit("<table><tr><td>"), F.col("id"), F.lit("</td></tr></table>"))
    made_up = spark.range(200).select(F.col("id").alias("page_id"), F.lit(200).alias("http_status"), html.alias("html"))
    made_up.coalesce(1).write.parquet(str(tmp_path / "pages"))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        walked = P.with_nodes(spark.read.parquet(str(tmp_path / "pages"))).select(
            "page_id", F.col("nodes.cells").alias("cells"), F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert {r.page_id: r.cells for r in walked} == {i: [str(i)] for i in range(200)}
    sizes = [sum(r.task == task for r in walked) for task in {r.task for r in walked}]
    assert len(sizes) > 20 and max(sizes) < 20
