"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mixture in proportion to its weight, but no
more than ``max_epochs`` times what it holds; what the clamped sources leave is
shared out again among the others until nothing exceeds its cap.  A source then
gives whole repetitions of all its documents, and a fraction of a repetition as
a seeded random sample of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.ordering import with_rank
from courtside.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
MARKS = ("size", "source_size", "target", "repeats")


def n_words(text: Column) -> Column:
    """Number of words of a whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int, id_col: str, text_col: str) -> Column:
    """A document's place in a random order, from 0 to 2^63; equal documents share it."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).bitwiseAND(F.lit(2**63 - 1))


def capped_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares of ``total`` in proportion to weight, clamped.

    Each round clamps the sources whose share exceeds their cap and finds the
    level per unit of weight that spends the rest; it ends when no further one
    is clamped.  Only three sums return to the Spark driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        over = cap <= F.col("weight") * F.lit(level)
        taken, weight, now = sources.agg(F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)).first()
        if now == clamped or not weight:
            break
        level, clamped = (total - (taken or 0.0)) / weight, now
    if not weight:
        return sources.withColumn("target", cap)
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def sampling_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``whole`` repetitions, and ``last_draw`` up to which documents come once more, and ``top_up`` likewise.

    ``sizes`` holds source, size and draw of each document.  The random order is
    cut into buckets, so that only one small bucket of a source is summed up
    document by document.
    """
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    targets = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    bucket = F.shiftright("draw", 63 - BUCKET_BITS)
    by_source = Window.partitionBy("source")
    sums = (sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("in_bucket"))
            .withColumn("upto", F.sum("in_bucket").over(by_source.orderBy("bucket"))))
    edge = (sums.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .where("upto > rest and upto - in_bucket <= rest")
            .select("t.source", "bucket", (F.col("rest") - F.col("upto") + F.col("in_bucket")).alias("room")))
    inside = (sizes.alias("d").join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (bucket == F.col("bucket")))
              .select("d.source", "draw", "size", "room", "bucket")
              .withColumn("upto", F.sum("size").over(by_source.orderBy("draw"))))
    fits = F.col("upto") <= F.col("room")
    cut = inside.groupBy("source").agg(
        F.coalesce(F.max(F.when(fits, F.col("draw"))), F.shiftleft(F.first("bucket"), 63 - BUCKET_BITS) - 1).alias("last_draw"),
        (F.first("room") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0))).alias("short"))
    # of the documents left over, the one whose size comes nearest to what is still short
    off = F.abs(F.col("size") - F.col("short"))
    top_up = (sizes.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("draw") > F.col("last_draw")))
              .where(off < F.col("short")).groupBy("d.source").agg(F.min_by("draw", F.struct(off, "draw")).alias("top_up")))
    all_of_it = F.when(F.col("rest") > 0, F.lit(2**63 - 1)).otherwise(F.lit(-1))
    return (targets.alias("t").join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
            .join(top_up.alias("u"), F.col("t.source").eqNullSafe(F.col("u.source")), "left")
            .select("t.source", "source_size", "target", "whole", F.coalesce("last_draw", all_of_it).alias("last_draw"),
                    F.coalesce("top_up", F.lit(-1)).alias("top_up")))


def mix_sources(docs: DataFrame, weigh, max_epochs: float = 3, seed: int = 1, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every row of ``docs`` with ``size`` (words), ``source_size``, ``target`` and ``repeats``.

    ``weigh`` takes the sources (source, source_size) and adds ``weight``.  The
    mixture is as large as all documents together, or as the caps allow.  Null
    is a source of its own; null texts have no words.  Equal rows are repeated
    alike, and the same rows give the same mixture on any partitioning.  An
    empty table gives an empty one.  Columns named like a result give way to it.
    """
    marks = {"size": n_words(F.col(text_col)), "draw": draw(seed, id_col, text_col)}
    sizes = cut_lineage(docs.select(F.col(source_col).alias("source"), *(c.alias(n) for n, c in marks.items())))
    sources = cut_lineage(weigh(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    plan = cut_lineage(sampling_plan(sizes, capped_targets(sources, float(total), max_epochs)))
    plan = plan.select(F.struct(*plan.columns).alias("_plan"))
    own = docs.select(*(F.col(c) for c in docs.columns), F.struct(*(c.alias(n) for n, c in marks.items())).alias("_own"))
    again = (F.col("_own.draw") <= F.col("_plan.last_draw")) | (F.col("_own.draw") == F.col("_plan.top_up"))
    return (own.join(plan, F.col(source_col).eqNullSafe(F.col("_plan.source")))
            .select(*(F.col(c) for c in docs.columns if c not in MARKS), F.col("_own.size").alias("size"), "_plan.source_size", "_plan.target",
                    (F.col("_plan.whole") + again.cast("long")).alias("repeats")))


def weights_in_turn(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weigh sources by the given weights in turn, in the order of their names (code points, null last)."""
    ranked = with_rank(sources, [F.col("source").isNull(), F.col("source")], "place")
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))).drop("place")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mixture takes, with its source's size and target."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return (mix_sources(docs, weights_in_turn)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")))
