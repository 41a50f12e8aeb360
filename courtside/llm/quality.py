"""Quality filter by importance resampling.

Two generative models of hashed word n-grams, one of target texts and one of
all texts, give every document the ratio of its likelihoods.  Documents are
drawn without replacement in proportion to that ratio: each gets a seeded
Gumbel draw added to its log ratio, and the top k of the sums are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.ordering import with_rank
from courtside.llm.words import Words, slices
from courtside.session import cut_lineage

BUCKETS = 1 << 16
PRIOR = 5.0
#: Ids that are copied to every executor, some 50 bytes each.
FEW_TARGETS = 1_000_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, punctuation runs and pairs of them, and each text's first.

    A word that repeats the one before counts as a repeat mark, whatever the word.
    """
    words = Words(texts, punctuation=True)
    repeat = np.zeros(len(words.hashes), bool)
    repeat[1:] = words.hashes[1:] == words.hashes[:-1]
    repeat[words.first[:-1][words.first[:-1] < len(repeat)]] = False
    words.hashes[repeat] = np.uint64(1)
    pairs, first = words.ngrams(2)
    both = np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)
    text = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(words.first)), np.repeat(np.arange(len(texts)), np.diff(first))])
    return both.astype(np.int64), text


def counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each bucket comes up in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                sums += np.bincount(features(texts)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(sums)], ["bucket", "n"])

    found = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(BUCKETS)
    sums[found.bucket] = found.n
    return sums


def target_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, few: int = FEW_TARGETS) -> DataFrame:
    """Id and text of the documents labelled as targets, stored once for all that reads them.

    Up to ``few`` ids are sent to every executor, so that texts stay where they
    are; of more, each text is moved once.
    """
    good = cut_lineage(labels.where("quality = 1").select(id_col).distinct())
    return cut_lineage(docs.select(id_col, text_col).join(F.broadcast(good) if good.count() <= few else good, id_col, "left_semi"))


def log_ratios(raw: np.ndarray, target: np.ndarray, all_raw: np.ndarray, all_target: np.ndarray) -> np.ndarray:
    """Log of target over raw frequency, from a bucket's counts and those of all buckets together.

    ``PRIOR`` n-grams are added to what a bucket has and to what it would have
    if targets were like all texts: buckets with little evidence count for little.
    """
    return np.log((target + PRIOR) / (raw * (all_target / np.maximum(all_raw, 1)) + PRIOR))


def ratios_unseen(texts: pa.Array, sums: np.ndarray) -> np.ndarray:
    """Each target's log ratio as if it were not labelled: all other targets against all documents."""
    buckets, text = features(texts)
    each, times = np.unique(text * BUCKETS + buckets, return_counts=True)
    text, buckets = each // BUCKETS, each % BUCKETS
    own = np.bincount(text, times, len(texts))[text]
    ratios = log_ratios(sums[0][buckets], sums[1][buckets] - times, sums[0].sum(), sums[1].sum() - own)
    return np.bincount(text, times * ratios, len(texts))


def gumbel(seed: int, *columns: str) -> Column:
    """A standard Gumbel draw that depends on the row's values alone."""
    uniform = (F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit(2**52 - 1)) + F.lit(0.5)) / F.lit(float(2**52))
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, hold: float = 0.995, seed: int = 1,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``log_ratio``, ``draw`` (log ratio plus Gumbel draw) and ``sampled``.

    ``labels`` has the id column and ``quality`` (1: target).  The target model
    is fitted on all labelled documents, the raw model on all documents.  The
    sample is the top ``k`` of the draws, or as many as are needed to hold the
    share ``hold`` of the targets, each judged as if it were not labelled.
    Null texts and those without words have a log ratio of 0 and are never
    sampled; without targets, all others are.  Equal rows are drawn alike.
    Columns named like a result give way to it.
    """
    targets = target_texts(docs, labels, id_col, text_col)
    sums = np.stack([counts(docs, text_col), counts(targets, text_col)])
    context = labels.sparkSession.sparkContext
    weights, known = context.broadcast(log_ratios(*sums, *sums.sum(axis=1))), context.broadcast(sums)

    @F.arrow_udf("double")
    def ratio(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for at, part in slices(texts):
            buckets, text = features(part)
            out[at:at + len(part)] = np.bincount(text, weights.value[buckets], len(part))
        return pa.array(out)

    @F.arrow_udf("double")
    def ratio_unseen(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(ratios_unseen(part, known.value) for _, part in slices(texts))]))

    draw = F.col("log_ratio") + gumbel(seed, id_col, text_col)
    scored = docs.withColumn("log_ratio", ratio(text_col)).withColumn("draw", draw)
    worded = F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    if k is not None:
        places = with_rank(scored.where(worded).select(id_col, "draw").distinct(), [F.desc("draw"), F.col(id_col)], "_place")
        taken = places.where(F.col("_place") < k).select(F.struct(id_col, "draw").alias("_top"), F.lit(True).alias("_taken"))
        marked = scored.join(taken, F.struct(id_col, "draw").eqNullSafe(F.col("_top")), "left")
        return marked.withColumn("sampled", worded & F.coalesce("_taken", F.lit(False))).drop("_top", "_taken")
    floor = lowest_held(targets.withColumn("log_ratio", ratio_unseen(text_col)).select(draw.alias("draw")), hold)
    return scored.withColumn("sampled", worded & (F.col("draw") >= F.lit(floor)))


def lowest_held(draws: DataFrame, hold: float) -> float:
    """The draw that the share ``hold`` of all draws reaches; minus infinity without any."""
    placed = cut_lineage(with_rank(draws, [F.col("draw")], "_place"))
    place = max(math.ceil(round((1 - hold) * placed.count(), 6)) - 1, 0)
    found = placed.where(F.col("_place") == place).first()
    return float("-inf") if found is None else found["draw"]


def quality_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to good text, and whether the resampling takes it."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return resample(docs, labels).select("doc_id", "log_ratio", "draw", "sampled")
