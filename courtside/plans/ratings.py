"""Ratings ingestion jobs: pages to typed, name-mapped team-season ratings.

Pipeline: scan pages with a fixed schema, walk text nodes once per page
(Arrow-batched Python), cut and type records with array expressions,
quarantine pages that cannot be used, keep the latest usable fetch per
(source, division, season), map labels through the alias list, and store the
result partitioned by season.  Pages move once, dealt evenly over the tasks that
walk them; after that only small (page id, fetch time) structs and the alias
list take part in shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.operators.aliases import apply_aliases
from courtside.operators.pages import (A_STATS, B_NODE3, b_label, b_predictor_node, latest_usable, parsed_pages,
                                       ratings_a_rows, ratings_b_rows, typed_pages)
from courtside.functions.text import DECIMAL_PATTERN, INT_PATTERN, strip, tokens
from courtside.session import cut_lineage

def _typed(pages: DataFrame) -> DataFrame:
    """Typed pages: ``pages`` itself when already typed, else parse it."""
    return pages if "reason" in pages.columns else typed_pages(pages)


def prepared_pages(pages: DataFrame) -> DataFrame:
    """Parse every page once and checkpoint the typed records (html dropped).

    Jobs that use the ratings several times (both sides of a game, both
    publishers, counts and rows) read this checkpoint instead of walking the
    HTML again for each use.
    """
    return cut_lineage(typed_pages(pages).drop("nodes"))


RATINGS_A_COLUMNS = ["page_id", "position", "division", "season", "team", "conf", "rank", "wins", "losses",
                     *A_STATS]
RATINGS_B_COLUMNS = ["page_id", "position", "division", "season", "team", "rating", *B_NODE3,
                     "predictor", "predictor_rank"]


def page_text_nodes(pages: DataFrame) -> DataFrame:
    """One row per fetched page and node path: ``cells``/``links`` (A), ``runs`` (B)."""
    p = parsed_pages(pages).where(F.col("fetched"))
    paths = F.when(F.col("source") == "A", F.array(
        F.struct(F.lit("cells").alias("path"), F.col("nodes.cells").alias("nodes")),
        F.struct(F.lit("links").alias("path"), F.col("nodes.links").alias("nodes")),
    )).otherwise(F.array(F.struct(F.lit("runs").alias("path"), F.col("run_nodes").alias("nodes"))))
    return p.select("page_id", "source", "season", F.inline(paths))


def source_a_records(pages: DataFrame) -> DataFrame:
    """Raw 11-field records of every usable source A page, with their labels."""
    t = _typed(pages).where(F.col("reason").isNull() & (F.col("source") == "A"))
    r = t.select("page_id", F.explode("a_records").alias("r"))
    return r.select("page_id", F.col("r.position").alias("position"),
                    F.get("r.fields", 0).alias("rank_text"), F.get("r.fields", 1).alias("wl_text"),
                    F.slice("r.fields", 3, len(A_STATS)).alias("stats"),
                    F.col("r.team_label").alias("team_label"), F.col("r.conf_label").alias("conf_label"))


def source_b_records(pages: DataFrame) -> DataFrame:
    """Raw anchored runs of every usable source B page, one row per run."""
    t = _typed(pages).where(F.col("reason").isNull() & (F.col("source") == "B"))
    r = t.select("page_id", "layout", F.explode("b_records").alias("r"))
    return r.select("page_id", F.col("r.position").alias("position"), "layout", F.col("r.nodes").alias("nodes"))


def quarantine_malformed_pages(pages: DataFrame) -> DataFrame:
    """Every unusable page with its first reason: fetch_failed, bad_shape or empty."""
    t = _typed(pages)
    return t.where(F.col("reason").isNotNull()).select(
        "page_id", "source", "division", "season", "fetched_at", "http_status", "reason")


def latest_page_per_source_season(pages: DataFrame) -> DataFrame:
    """The page ingestion uses per (source, division, season), with fetch counts."""
    t = _typed(pages)
    counts = t.groupBy("source", "division", "season").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("usable"),
        F.max(F.when(F.col("reason").isNull(), F.struct("fetched_at", "page_id"))).alias("_m"))
    return (counts.where(F.col("_m").isNotNull())
            .select("source", "division", "season", F.col("_m.page_id").alias("page_id"),
                    F.col("_m.fetched_at").alias("fetched_at"), "fetches", "usable"))


def _ratings_a(typed: DataFrame, aliases: DataFrame) -> DataFrame:
    rows = ratings_a_rows(latest_usable(typed))
    rows = rows.withColumn("source", F.lit("A"))
    mapped = apply_aliases(rows, "label", aliases)
    return mapped.select(*RATINGS_A_COLUMNS)


def _ratings_b(typed: DataFrame, aliases: DataFrame) -> DataFrame:
    rows = ratings_b_rows(latest_usable(typed))
    rows = rows.withColumn("source", F.lit("B"))
    mapped = apply_aliases(rows, "label", aliases)
    return mapped.select(*RATINGS_B_COLUMNS)


def ingest_ratings_a(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed source A ratings of the latest usable page per division and season."""
    return _ratings_a(_typed(pages).where(F.col("source") == "A"), aliases)


def ingest_ratings_b(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed source B ratings, each page in its season's layout."""
    return _ratings_b(_typed(pages).where(F.col("source") == "B"), aliases)


def ratings_with_labels(pages: DataFrame, aliases: DataFrame, source: str) -> DataFrame:
    """Ingested rows of one source that also keep the publisher's label."""
    typed = _typed(pages).where(F.col("source") == source)
    rows = (ratings_a_rows if source == "A" else ratings_b_rows)(latest_usable(typed))
    rows = rows.withColumn("source", F.lit(source))
    return apply_aliases(rows, "label", aliases)


def canonicalize_names(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (source, label) of the ingested records with their mapping status."""
    typed = _typed(pages)
    latest = latest_usable(typed)
    labels = (ratings_a_rows(latest).select(F.lit("A").alias("source"), "label")
              .unionByName(ratings_b_rows(latest).select(F.lit("B").alias("source"), "label"))
              .distinct())
    out = apply_aliases(labels, "label", aliases, out_col="canonical", status_col="status")
    return out.select("source", "label", "canonical", "status")


def duplicate_team_seasons(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """(source, season, team) holding two or more rating rows after mapping."""
    both = (ratings_with_labels(pages, aliases, "A").select("source", "season", "team", "label", "division")
            .unionByName(ratings_with_labels(pages, aliases, "B").select("source", "season", "team", "label", "division")))
    g = both.groupBy("source", "season", "team").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.array_sort(F.collect_set("division")).alias("divisions"))
    return g.where(F.col("rows") >= 2)


def infer_numeric_columns(pages: DataFrame) -> DataFrame:
    """Per publisher, layout and field: integer, decimal or text, from every usable page.

    One pass: each record field becomes (source, layout, field, value) and a
    single aggregate counts blanks, integers and decimals per field.
    """
    t = _typed(pages).where(F.col("reason").isNull())
    a_names = ["rank", "wl", *A_STATS]
    a = (t.where(F.col("source") == "A").select(F.explode("a_records").alias("r"))
         .select(F.lit("A").alias("source"), F.lit("table").alias("layout"),
                 F.inline(F.arrays_zip(F.array(*[F.lit(n) for n in a_names]).alias("field"),
                                       F.col("r.fields").alias("value")))))
    season = F.col("season")
    b = t.where(F.col("source") == "B").select("layout", "season", F.explode("b_records").alias("r"))
    nodes = F.col("r.nodes")
    t2, t3 = tokens(F.get(nodes, 1)), tokens(F.get(nodes, 2))
    tp = tokens(F.get(nodes, b_predictor_node(season) - 1))
    b_fields = [("team", F.get(nodes, 0)), ("rating", F.get(t2, 0))]
    b_fields += [(n, F.get(t3, i)) for i, n in enumerate(B_NODE3)]
    b_fields += [("predictor", F.get(tp, 0)), ("predictor_rank", F.get(tp, 1))]
    b_fields[0] = ("team", b_label(F.get(nodes, 0), season))
    b = b.select(F.lit("B").alias("source"), "layout", F.inline(F.array(*[
        F.struct(F.lit(n).alias("field"), v.alias("value")) for n, v in b_fields])))
    vals = a.unionByName(b).withColumn("v", strip(F.col("value")))
    blank = F.col("v").isNull() | (F.col("v") == "")
    g = vals.groupBy("source", "layout", "field").agg(
        F.count(F.when(~blank, 1)).alias("values"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(~blank & ~F.col("v").rlike(INT_PATTERN), 1)).alias("_not_int"),
        F.count(F.when(~blank & ~F.col("v").rlike(DECIMAL_PATTERN), 1)).alias("bad"))
    kind = F.when(F.col("_not_int") == 0, "int").when(F.col("bad") == 0, "double").otherwise("string")
    return g.select("source", "layout", "field", kind.alias("kind"), "values", "blank", "bad")


def expected_page_manifest(pages: DataFrame, game_log: DataFrame, first: int = 2003,
                           last: int | None = None) -> DataFrame:
    """Expected page per source, division and season, with what was fetched.

    Divisions come from the log; seasons run from ``first`` to ``last`` (the
    log's largest season by default), generated with ``sequence`` per division.
    """
    divs = game_log.select("division").distinct()
    end = F.lit(last) if last is not None else game_log.select(F.max("season")).scalar()
    manifest = divs.select("division", F.explode(F.sequence(F.lit(first), end)).alias("season"))
    manifest = manifest.select(F.explode(F.array(F.lit("A"), F.lit("B"))).alias("source"), "division", "season")
    t = _typed(pages)
    ok = F.col("fetched")
    counts = t.groupBy("source", "division", "season").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(ok, 1)).alias("ok_fetches"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("usable"),
        F.max("fetched_at").alias("last_fetched_at"))
    m = manifest.join(counts, ["source", "division", "season"], "left")
    return m.select("source", "division", "season",
                    F.coalesce("fetches", F.lit(0)).alias("fetches"),
                    F.coalesce("ok_fetches", F.lit(0)).alias("ok_fetches"),
                    F.coalesce("usable", F.lit(0)).alias("usable"),
                    "last_fetched_at",
                    (F.coalesce("usable", F.lit(0)) == 0).alias("missing"))


def page_revisions(pages: DataFrame) -> DataFrame:
    """Fields that changed between consecutive usable fetches of one source A page.

    Fetches of a (division, season) are ordered by (fetched_at, page_id); the
    window over them holds one row per fetch, not per team, so it stays small
    however many teams a page lists.
    """
    t = _typed(pages).where(F.col("source") == "A").where(F.col("reason").isNull())
    fetch = t.select("page_id", "division", "season", "fetched_at")
    w = Window.partitionBy("division", "season").orderBy("fetched_at", "page_id")
    pairs = (fetch.withColumn("old_page", F.lag("page_id").over(w))
             .where(F.col("old_page").isNotNull())
             .select("division", "season", "old_page", F.col("page_id").alias("new_page")))
    names = ["rank", "wl", *A_STATS, "conf"]
    recs = t.select("page_id", F.explode("a_records").alias("r")).select(
        "page_id", F.col("r.position").alias("position"), F.col("r.team_label").alias("team_label"),
        F.array(*[F.get("r.fields", i) for i in range(11)], F.col("r.conf_label")).alias("vals"))
    first = recs.groupBy("page_id", "team_label").agg(F.min(F.struct("position", "vals")).alias("_f")) \
        .select("page_id", "team_label", F.col("_f.vals").alias("vals"))
    old = first.select(F.col("page_id").alias("old_page"), "team_label", F.col("vals").alias("old_vals"))
    new = first.select(F.col("page_id").alias("new_page"), "team_label", F.col("vals").alias("new_vals"))
    j = pairs.join(old, "old_page").join(new, ["new_page", "team_label"])
    diffs = F.filter(F.transform(F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("field"),
                                              F.col("old_vals").alias("o"), F.col("new_vals").alias("n")),
                                 lambda z: z), lambda z: ~(z["o"].eqNullSafe(z["n"])))
    return j.select("division", "season", "old_page", "new_page", "team_label", F.inline(diffs)).select(
        "division", "season", "old_page", "new_page", "team_label", "field",
        F.col("o").alias("old_text"), F.col("n").alias("new_text"))
