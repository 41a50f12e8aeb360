"""Publisher-name to log-name mapping with per-publisher alias lists.

Lookups are exact (case, spaces and code points count), one hop and
many-to-one.  An alias listed with two or more different targets is a
conflict and is not applied.  The alias list is a DataFrame joined on
``(source, alias)``, so it can grow with the data; Spark broadcasts it only
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage


def alias_targets(aliases: DataFrame) -> DataFrame:
    """Per (source, alias): sorted distinct targets and the raw row count."""
    return (aliases.groupBy("source", "alias")
            .agg(F.array_sort(F.collect_set("canonical")).alias("targets"),
                 F.count(F.lit(1)).alias("rows")))


def apply_aliases(df: DataFrame, label_col: str, aliases: DataFrame, source_col: str = "source",
                  out_col: str = "team", status_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the one target of the label's alias, else the label.

    With ``status_col``, also say whether the label was ``mapped``, hit a
    ``conflict`` (several targets) or was ``unmapped``.
    """
    t = alias_targets(aliases).select(
        F.col("source").alias("_as"), F.col("alias").alias("_aa"), F.col("targets").alias("_at"))
    j = df.join(t, (F.col(source_col) == F.col("_as")) & (F.col(label_col) == F.col("_aa")), "left")
    n = F.size("_at")
    mapped = F.col("_at").isNotNull() & (n == 1)
    j = j.withColumn(out_col, F.when(mapped, F.get("_at", 0)).otherwise(F.col(label_col)))
    if status_col:
        j = j.withColumn(status_col, F.when(F.col("_at").isNull(), F.lit("unmapped"))
                         .when(mapped, F.lit("mapped")).otherwise(F.lit("conflict")))
    return j.drop("_as", "_aa", "_at")


def alias_chains(aliases: DataFrame) -> DataFrame:
    """Alias rows whose target is itself the alias of another row of the same source.

    ``next`` lists the second alias's targets; ``cycle`` is true when following
    aliases from the row's own target leads back to its alias.  Aliases that lead
    nowhere, or that nothing leads to, can't be on a circle and are dropped over
    and over; only within what is left are reachable pairs joined (path doubling).
    """
    rows = aliases.select("source", "alias", "canonical").distinct()
    targets = alias_targets(rows).select("source", F.col("alias").alias("canonical"), F.col("targets").alias("next"))
    chained = rows.join(targets, ["source", "canonical"]).where((F.col("alias") != F.col("canonical")) | (F.size("next") > 1))

    edges = rows.select("source", F.col("alias").alias("src"), F.col("canonical").alias("dst"))
    reach = cut_lineage(edges.distinct())
    left, before = reach.count(), None
    while left and left != before:
        begins, ends = reach.select("source", F.col("src").alias("dst")), reach.select("source", F.col("dst").alias("src"))
        reach = cut_lineage(reach.join(begins, ["source", "dst"], "left_semi").join(ends, ["source", "src"], "left_semi").select("source", "src", "dst"))
        left, before = reach.count(), left
    while True:
        step = (reach.alias("a").join(reach.alias("b"),
                                      (F.col("a.source") == F.col("b.source")) & (F.col("a.dst") == F.col("b.src")))
                .select(F.col("a.source").alias("source"), F.col("a.src").alias("src"), F.col("b.dst").alias("dst")))
        grown = reach.unionByName(step).distinct()
        grown = cut_lineage(grown)
        if grown.count() == reach.count():
            reach = grown
            break
        reach = grown
    back = reach.select("source", F.col("src").alias("canonical"), F.col("dst").alias("alias"), F.lit(True).alias("returns"))
    return (chained.join(back, ["source", "alias", "canonical"], "left")
            .select("source", "alias", "canonical", "next", F.coalesce("returns", F.lit(False)).alias("cycle")))


FORMAT_CHARS = r"[\p{Cf}]"


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Audit rows per (source, alias, problem) over the alias lists.

    Problems: ``conflict`` (several targets), ``chain`` (a target is an alias
    of the same source), ``whitespace`` (alias or a target has leading or
    trailing white space, or a double space), ``mark`` (the alias contains a
    format character such as U+FEFF) and ``repeat`` (an identical row occurs
    more than once).
    """
    per_row = aliases.groupBy("source", "alias", "canonical").agg(F.count(F.lit(1)).alias("n"))
    ws = r"(?U)^\s|\s$|  "
    per_alias = per_row.groupBy("source", "alias").agg(
        F.array_sort(F.collect_set("canonical")).alias("targets"),
        F.sum("n").alias("rows"),
        F.max(F.when(F.col("n") > 1, 1).otherwise(0)).alias("_rep"),
        F.max(F.when(F.col("canonical").rlike(ws), 1).otherwise(0)).alias("_ws_target"))
    alias_names = per_row.select("source", F.col("alias").alias("_t")).distinct()
    chain = (per_row.join(alias_names, (per_row["source"] == alias_names["source"]) & (F.col("canonical") == F.col("_t")), "left_semi")
             .select("source", "alias").distinct().withColumn("_chain", F.lit(1)))
    a = per_alias.join(chain, ["source", "alias"], "left")
    problems = F.filter(F.array(
        F.when(F.size("targets") >= 2, F.lit("conflict")),
        F.when(F.col("_chain") == 1, F.lit("chain")),
        F.when(F.col("alias").rlike(ws) | (F.col("_ws_target") == 1), F.lit("whitespace")),
        F.when(F.col("alias").rlike(FORMAT_CHARS), F.lit("mark")),
        F.when(F.col("_rep") == 1, F.lit("repeat")),
    ), lambda p: p.isNotNull())
    return a.select("source", "alias", F.explode(problems).alias("problem"), "targets", "rows")
