"""Ratings pages to records: node lists, raw records, quarantine, typed rows.

A page is a row and many pages are parsed in one job.  The only Python step is
the text-node walk (:mod:`courtside.functions.html_nodes`); cutting node lists
into records, anchoring the text layout's runs, splitting fields and typing
values are Spark array and string expressions on the node arrays.

Source A prints one HTML table row per team: eleven statistic cells (rank,
``W-L`` record and nine ratings) and two links (team and conference).  Source
B prints runs of text nodes; a node holding both ``&nbsp`` and ``=`` starts a
run of 6 nodes (seasons to 2013) or 8 (later), and the run's nodes are split
into whitespace tokens, ``&nbsp`` and ``|`` being fillers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.html_nodes import page_nodes_udf
from courtside.functions.text import parse_double, parse_int, strip, tokens

A_WIDTH = 11
# The nine decimal statistics of a source A record, after rank and W-L, in page order.
A_STATS = ["adj_em", "adj_o", "adj_d", "adj_t", "luck", "opp_adj_em", "opp_o", "opp_d", "ncsos_adj_em"]
# Source B's eight node-3 fields, fillers removed, in print order.
B_NODE3 = ["wins", "losses", "sched", "sched_rank", "win_tier1", "loss_tier1", "win_tier2", "loss_tier2"]
B_TEXT_FIELDS = {"sched", "sched_rank"}

# Source B layouts by season: name, first season, last season, run width and
# the node (from 1) carrying the predictor value and rank.
B_LAYOUTS = [
    ("to2013", None, 2013, 6, 4),
    ("2014to2015", 2014, 2015, 8, 7),
    ("from2016", 2016, None, 8, 5),
]

#: Pages that one task walks; some 50 kB each.
PAGES_PER_TASK = 200

PAGE_IDENTITY = ["page_id", "source", "division", "season", "fetched_at", "http_status"]


def _season_case(values: dict[str, object], season: Column) -> Column:
    out = None
    for name, first, last, *_ in B_LAYOUTS:
        cond = F.lit(True)
        if first is not None:
            cond = cond & (season >= first)
        if last is not None:
            cond = cond & (season <= last)
        v = values[name] if isinstance(values[name], Column) else F.lit(values[name])
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out


def b_layout(season: Column) -> Column:
    return _season_case({n: n for n, *_ in B_LAYOUTS}, season)


def b_width(season: Column) -> Column:
    return _season_case({n: w for n, _, _, w, _ in B_LAYOUTS}, season)


def b_predictor_node(season: Column) -> Column:
    return _season_case({n: p for n, _, _, _, p in B_LAYOUTS}, season)


def spread(pages: DataFrame) -> DataFrame:
    """Pages dealt over tasks of about ``PAGES_PER_TASK``, at least one task per core.

    Walking a page is CPU-bound and takes memory in proportion to the pages a
    task holds.  How the scan splits its files says little about either: a file
    written as one row group is read by one task, whatever its number of splits.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return pages.repartition(max(cores, -(-pages.count() // PAGES_PER_TASK)), "page_id")


def with_nodes(pages: DataFrame) -> DataFrame:
    """Add ``nodes`` (struct of cells, links, pre2, fonts) for fetched pages.

    Only the columns needed later travel through the Python step; the html
    column is dropped right after it.
    """
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    return (spread(pages).withColumn("fetched", ok)
            .withColumn("nodes", F.when(F.col("fetched"), page_nodes_udf(F.col("html"))))
            .drop("html"))


def _a_records(nodes: Column) -> Column:
    """Source A: cut cells into records of 11, pair record i with link pair i."""
    cells, links = nodes["cells"], nodes["links"]
    k = F.floor(F.size(cells) / A_WIDTH).cast("int")
    recs = F.transform(
        F.sequence(F.lit(1), F.greatest(k, F.lit(1))),
        lambda i: F.struct(
            i.alias("position"),
            F.slice(cells, (i - 1) * A_WIDTH + 1, A_WIDTH).alias("fields"),
            F.get(links, 2 * i - 2).alias("team_label"),
            F.get(links, 2 * i - 1).alias("conf_label"),
        ))
    return F.when(k > 0, recs).otherwise(F.array())


def _a_shape_ok(nodes: Column) -> Column:
    n, m = F.size(nodes["cells"]), F.size(nodes["links"])
    return ((n % A_WIDTH) == 0) & ((m % 2) == 0) & ((n / A_WIDTH) == (m / 2))


def _b_runs_text(nodes: Column, season: Column) -> Column:
    return F.when(season <= 2013, nodes["pre2"]).otherwise(nodes["fonts"])


def _b_anchors(run_nodes: Column) -> Column:
    n = F.size(run_nodes)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    anchors = F.filter(idx, lambda i: (i <= n) & F.get(run_nodes, i - 1).contains("&nbsp")
                       & F.get(run_nodes, i - 1).contains("="))
    return F.when(n > 0, anchors).otherwise(F.array().cast("array<int>"))


def _b_records(run_nodes: Column, season: Column) -> Column:
    """Source B: one raw run per anchor, position counted from 1."""
    width = b_width(season)
    anchors = _b_anchors(run_nodes)
    return F.transform(anchors, lambda a, j: F.struct(
        (j + 1).alias("position"),
        F.slice(run_nodes, a, width).alias("nodes"),
        a.alias("anchor")))


def _b_overrun(run_nodes: Column, season: Column) -> Column:
    width = b_width(season)
    return F.exists(_b_anchors(run_nodes), lambda a: a + width - 1 > F.size(run_nodes))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every page with its node lists, raw records and shape verdict.

    Columns: page identity, ``url``, ``fetched``, ``nodes``, ``layout``,
    ``run_nodes`` (source B's node list for its layout), ``a_records``,
    ``b_records`` and ``shape_ok``.  Typing is done by :func:`typed_records`.
    """
    df = with_nodes(pages.select(*PAGE_IDENTITY, "url", "html"))
    season = F.col("season")
    is_a = F.col("source") == "A"
    df = df.withColumn("layout", F.when(is_a, F.lit("table")).otherwise(b_layout(season)))
    df = df.withColumn("run_nodes", F.when(~is_a & F.col("fetched"), _b_runs_text(F.col("nodes"), season)))
    df = df.withColumn("a_records", F.when(is_a & F.col("fetched"), _a_records(F.col("nodes"))))
    df = df.withColumn("b_records", F.when(~is_a & F.col("fetched"), _b_records(F.col("run_nodes"), season)))
    shape = F.when(is_a, _a_shape_ok(F.col("nodes"))).otherwise(~_b_overrun(F.col("run_nodes"), season))
    return df.withColumn("shape_ok", F.when(F.col("fetched"), shape))


# ---------------------------------------------------------------- typing

# A lambda's expressions are evaluated wherever they occur.  So records are typed in
# steps, each of which refers to the values of the one before.

def _with_ok(records: Column, fields: list[str], needed: list[str]) -> Column:
    """Records with ``ok``: all of the record is there (``whole``) and every needed field has a value."""
    def checked(r: Column) -> Column:
        ok = r["whole"]
        for name in needed:
            ok = ok & r[name].isNotNull()
        return F.struct(*[r[name].alias(name) for name in fields], ok.alias("ok"))

    return F.transform(records, checked)


def _typed_a(records: Column) -> Column:
    def values(rec: Column) -> Column:
        f = rec["fields"]
        wl = F.get(f, 1)
        won, lost = (F.regexp_extract(wl, r"(?U)^\s*([0-9]+)-([0-9]+)\s*$", i).try_cast("int") for i in (1, 2))
        return F.struct(rec["position"].alias("position"), rec["team_label"].alias("label"), rec["conf_label"].alias("conf"),
                        parse_int(F.get(f, 0)).alias("rank"), won.alias("wins"), lost.alias("losses"),
                        *[parse_double(F.get(f, 2 + i)).alias(name) for i, name in enumerate(A_STATS)],
                        (F.size(f) == A_WIDTH).alias("whole"))

    numeric = ["rank", "wins", "losses", *A_STATS]
    return _with_ok(F.transform(records, values), ["position", "label", "conf", *numeric], numeric)


def b_label(node: Column, season: Column) -> Column:
    """Label from a run's first node: drop markers, trim, drop the rank word."""
    s = F.replace(F.replace(node, F.lit("="), F.lit("")), F.lit("&nbsp"), F.lit(""))
    early = F.replace(F.replace(s, F.lit("$"), F.lit("")), F.lit("*"), F.lit(""))
    s = F.when(season <= 2013, early).otherwise(s)
    s = strip(s)
    return strip(F.regexp_replace(s, r"(?U)^\S+", ""))


def _typed_b(records: Column, season: Column) -> Column:
    def cut(rec: Column) -> Column:
        nodes = rec["nodes"]
        return F.struct(rec["position"].alias("position"), b_label(F.get(nodes, 0), season).alias("label"),
                        tokens(F.get(nodes, 1)).alias("t2"), tokens(F.get(nodes, 2)).alias("t3"),
                        tokens(F.get(nodes, b_predictor_node(season) - 1)).alias("tp"), (F.size(nodes) == b_width(season)).alias("whole"))

    def values(rec: Column) -> Column:
        node3 = [F.get(rec["t3"], i) for i in range(len(B_NODE3))]
        return F.struct(rec["position"].alias("position"), rec["label"].alias("label"), parse_double(F.get(rec["t2"], 0)).alias("rating"),
                        *[(raw if name in B_TEXT_FIELDS else parse_int(raw)).alias(name) for name, raw in zip(B_NODE3, node3)],
                        parse_double(F.get(rec["tp"], 0)).alias("predictor"), parse_int(F.get(rec["tp"], 1)).alias("predictor_rank"),
                        rec["whole"].alias("whole"))

    fields = ["position", "label", "rating", *B_NODE3, "predictor", "predictor_rank"]
    return _with_ok(F.transform(F.transform(records, cut), values), fields, [f for f in fields[2:] if f not in B_TEXT_FIELDS])


def typed_pages(pages: DataFrame) -> DataFrame:
    """:func:`parsed_pages` plus typed records and the page's quarantine reason.

    ``reason`` is the first that applies of ``fetch_failed``, ``bad_shape``
    (records cannot be cut cleanly, or a numeric field does not parse) and
    ``empty`` (no record); null for a usable page.
    """
    df = parsed_pages(pages)
    season = F.col("season")
    is_a = F.col("source") == "A"
    df = df.withColumn("a_typed", F.when(is_a, _typed_a(F.col("a_records"))))
    df = df.withColumn("b_typed", F.when(~is_a, _typed_b(F.col("b_records"), season)))
    bad_record = F.when(is_a, F.exists("a_typed", lambda r: ~r["ok"])).otherwise(
        F.exists("b_typed", lambda r: ~r["ok"]))
    n_records = F.when(is_a, F.size("a_typed")).otherwise(F.size("b_typed"))
    reason = (F.when(~F.col("fetched"), F.lit("fetch_failed"))
              .when(~F.col("shape_ok") | bad_record, F.lit("bad_shape"))
              .when(n_records == 0, F.lit("empty")))
    return df.withColumn("reason", reason)


def usable(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull())


def latest_usable(typed: DataFrame) -> DataFrame:
    """Per (source, division, season), the usable page with the latest fetch.

    Ties on ``fetched_at`` go to the larger ``page_id``.  The choice is an
    aggregate of small structs joined back by page id, so the html never
    takes part in a shuffle.
    """
    ok = usable(typed)
    pick = (ok.groupBy("source", "division", "season")
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("_m"))
            .select(F.col("_m.page_id").alias("page_id")))
    return ok.join(pick, "page_id", "left_semi")


def ratings_a_rows(pages_subset: DataFrame) -> DataFrame:
    """One typed row per source A record of the given typed pages."""
    return (pages_subset.where(F.col("source") == "A")
            .select("page_id", "division", "season", F.inline("a_typed")))


def ratings_b_rows(pages_subset: DataFrame) -> DataFrame:
    return (pages_subset.where(F.col("source") == "B")
            .select("page_id", "division", "season", F.inline("b_typed")))
