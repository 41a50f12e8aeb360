"""Match team names by their won-lost records where spelling is no help.

A name that only the log uses and a team that only a publisher lists may be the
same team.  If so, its regular-season record agrees season after season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.names import with_name_form
from courtside.operators.gamelog import current_log
from courtside.session import cut_lineage

PLACE = ["source", "division", "season"]


def match_names_by_record(log: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame) -> DataFrame:
    """Per source and division: unrated log names with the unlogged teams whose records agree in most seasons, ties included.

    ``seasons`` counts those in which neither has a counterpart by name, and
    ``same_record`` those of them with equal records.  Pairs come from a join on
    the record itself, so names and teams that never agree don't meet.
    """
    rows = current_log(log, columns=["division", "season", "team", "wins", "round_name"]).where("team is not null")
    regular = F.col("round_name").isNull()
    spellings = rows.groupBy("division", "season", "team").agg(
        F.count("*").alias("n"), F.count_if(regular & (F.col("wins") == 1)).alias("wins"), F.count_if(regular & (F.col("wins") == 0)).alias("losses"))
    spellings = cut_lineage(with_name_form(spellings, "team", "normal_form"))
    logged = spellings.groupBy("division", "season", "normal_form").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    rated = [r.where("team is not null").select(F.lit(s).alias("source"), "division", "season", "team", "wins", "losses") for s, r in (("A", ratings_a), ("B", ratings_b))]
    rated = cut_lineage(with_name_form(rated[0].unionByName(rated[1]).distinct(), "team", "normal_form"))

    names = logged.join(rated.select(*PLACE).distinct(), ["division", "season"]).join(rated, [*PLACE, "normal_form"], "left_anti")
    names = cut_lineage(names.select(*PLACE, "normal_form", "wins", "losses"))
    teams = cut_lineage(rated.join(logged, ["division", "season", "normal_form"], "left_anti").drop("normal_form"))
    same = (names.join(teams, [*PLACE, "wins", "losses"]).groupBy("source", "division", "normal_form", "team")
            .agg(F.count_distinct("season").alias("same_record")))
    best = Window.partitionBy("source", "division", "normal_form")
    same = same.withColumn("_most", F.max("same_record").over(best)).where("same_record = _most").drop("_most")

    def loose_seasons(df: DataFrame, name: str, out: str) -> DataFrame:
        return df.groupBy("source", "division", name).agg(F.collect_set("season").alias(out))

    usual = (spellings.groupBy("division", "normal_form", "team").agg(F.sum("n").alias("n"))
             .groupBy("division", "normal_form").agg(F.min(F.struct(-F.col("n"), F.col("team").alias("name"))).alias("_usual")))
    return (same.join(loose_seasons(names, "normal_form", "_of_name"), ["source", "division", "normal_form"])
            .join(loose_seasons(teams, "team", "_of_team"), ["source", "division", "team"])
            .join(usual, ["division", "normal_form"])
            .select("source", "division", "normal_form", "team", F.col("_usual.name").alias("log_name"),
                    F.size(F.array_intersect("_of_name", "_of_team")).cast("long").alias("seasons"), "same_record"))


def with_matched_names(ratings: DataFrame, matches: DataFrame, source: str, min_seasons: int = 2) -> DataFrame:
    """``ratings`` with rows added under the log's spelling of teams matched by record.

    Only matches that are the only one of both their names and hold in
    ``min_seasons`` seasons or more count, and only in seasons in which no
    rating has the log's spelling, so no rating that matched before changes.
    """
    names, teams = Window.partitionBy("division", "normal_form"), Window.partitionBy("division", "team")
    sure = (matches.where((F.col("source") == source)).withColumns({"_teams": F.count("*").over(names), "_names": F.count("*").over(teams)})
            .where((F.col("_teams") == 1) & (F.col("_names") == 1) & (F.col("same_record") >= min_seasons)).select("division", "team", "log_name"))
    added = ratings.join(sure, ["division", "team"]).drop("team").withColumnRenamed("log_name", "team").select(*ratings.columns)
    return ratings.unionByName(added.join(ratings.select("season", "team").distinct(), ["season", "team"], "left_anti"))
