"""Help with names that match no rating: the closest rated names, and what a looser rule would match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.names import with_match_key, with_name_form
from courtside.plans.training import bracket_names
from courtside.session import cut_lineage

PLACE = ["season", "source"]
#: Names are searched within so many edits first; what is further away from all rated names is compared with every one of them.
REACH = (2, 5)


def segments(edits: int) -> Column:
    """The name in ``edits`` + 1 even parts, each with its number, beginning and the name's length.

    A name within ``edits`` edits has one of these parts unchanged.
    """
    size, parts = F.length("form"), edits + 1

    def bound(i: Column) -> Column:
        return F.floor(i * size / parts).cast("int")

    return F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: F.struct(
        size.alias("size"), i.alias("part"), F.substring("form", bound(i) + 1, bound(i + 1) - bound(i)).alias("text")))


def possible_segments(edits: int) -> Column:
    """The parts that names within ``edits`` edits of this one may share with it; some come twice."""
    size, parts = F.length("name_form"), edits + 1
    sizes = F.sequence(F.greatest(size - edits, F.lit(0)), size + edits)

    def at(of: Column, i: Column) -> Column:
        begin, end = F.floor(i * of / parts).cast("int"), F.floor((i + 1) * of / parts).cast("int")
        places = F.sequence(F.greatest(begin - edits, F.lit(0)), begin + edits)
        return F.transform(places, lambda p: F.struct(of.alias("size"), i.alias("part"), F.substring("name_form", p + 1, end - begin).alias("text")))

    return F.flatten(F.flatten(F.transform(sizes, lambda of: F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: at(of, i)))))


def sharing_a_part(wanted: DataFrame, rated: DataFrame, edits: int) -> DataFrame:
    """Pairs of names of a season and publisher that can be within ``edits`` edits.

    A name has up to hundreds of parts, so the size of the stored names says
    nothing about that of their parts: these are merged, never broadcast.  Names
    are dealt over a fixed number of tasks, as a small file of them is much work.
    """
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rated.select(*PLACE, "form", F.inline(segments(edits))).hint("merge")
    parts = wanted.repartition(tasks, *PLACE, "name_form").select(*PLACE, "name_form", F.inline(possible_segments(edits)))
    return parts.join(keys, [*PLACE, "size", "part", "text"]).select(*PLACE, "name_form", "form").distinct()


def nearest_forms(wanted: DataFrame, rated: DataFrame) -> DataFrame:
    """For each (season, source, name_form) the (form, distance) of all closest ``rated`` (season, source, form)."""
    found = []
    for edits in REACH:
        near = cut_lineage(closest(sharing_a_part(wanted, rated, edits), edits))
        found.append(near)
        wanted = cut_lineage(wanted.join(near, [*PLACE, "name_form"], "left_anti"))
    return found[0].unionByName(found[1]).unionByName(closest(wanted.join(rated, PLACE)))


def closest(pairs: DataFrame, within: int | None = None) -> DataFrame:
    """The pairs at each name's smallest distance, if that is at most ``within``."""
    measured = pairs.withColumn("distance", F.levenshtein("name_form", "form", within)).where("distance >= 0")
    place = F.rank().over(Window.partitionBy(*PLACE, "name_form").orderBy("distance"))
    return measured.withColumn("_place", place).where("_place = 1").select(*PLACE, "name_form", "form", "distance")


def alias_suggestions(unmatched: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame) -> DataFrame:
    """For each unmatched name (see ``audit_unmatched_names``) and publisher it lacks: the closest names rated that season.

    Names are compared without case, accents and extra spaces, by how many code
    points differ; all names at the smallest distance are listed, as rated.
    """
    lacking = unmatched.select("season", "name", F.explode(F.filter(F.array(
        F.when(F.col("missing_a"), "A"), F.when(F.col("missing_b"), "B")), lambda s: s.isNotNull())).alias("source"))
    lacking = cut_lineage(with_name_form(lacking.where("name is not null"), "name", "name_form"))
    rated = [r.where("team is not null").select("season", F.lit(s).alias("source"), F.col("team").alias("suggestion")).distinct()
             for s, r in (("A", ratings_a), ("B", ratings_b))]
    rated = cut_lineage(with_name_form(rated[0].unionByName(rated[1]), "suggestion", "form"))
    near = nearest_forms(lacking.select(*PLACE, "name_form").distinct(), rated.select(*PLACE, "form").distinct())
    return (lacking.join(near, [*PLACE, "name_form"]).join(rated, [*PLACE, "form"])
            .select("season", "name", "source", "suggestion", F.col("distance").cast("int").alias("distance")))


def name_rule_gain(log: DataFrame, ratings_a: DataFrame, ratings_b: DataFrame) -> DataFrame:
    """Per season and publisher: how many names of bracket games match a rating exactly, loosely, and ambiguously."""
    names = cut_lineage(with_match_key(bracket_names(log).drop("games"), "name", "_loose", True))
    counts = []
    for source, ratings in (("A", ratings_a), ("B", ratings_b)):
        teams = with_match_key(ratings.where("team is not null").groupBy("season", "team").agg(F.count("*").alias("n")), "team", "_loose", True)
        exact = teams.select("season", F.col("team").alias("name"), F.lit(1).alias("_exact"))
        loose = teams.groupBy("season", "_loose").agg(F.sum("n").alias("_rows"))
        matched = names.join(exact, ["season", "name"], "left").join(loose, ["season", "_loose"], "left")
        counts.append(matched.groupBy("season").agg(
            F.lit(source).alias("source"), F.count("*").alias("names"), F.count("_exact").alias("exact"), F.count("_rows").alias("loose"),
            F.count_if(F.col("_rows") >= 2).alias("ambiguous")))
    return counts[0].unionByName(counts[1])
