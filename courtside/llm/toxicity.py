"""Toxicity classifier whose scores don't depend on which group a sentence mentions.

A logistic model over the words of a text and their beginnings.  For labelled
texts that name a group, copies with other groups' names in the same places are
made, and the fit penalises every difference in score between text and copy.
Words that merely name a group so lose the weight that unbalanced labels would
give them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import Words, slices
from courtside.operators.logistic import UnfinishedFit

#: Names of groups that stand in the same place of a sentence, by kind.
GROUPS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"), ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "locals", "foreigners"), ("old", "young"), ("disabled", "deaf", "blind"),
)
BEGINNINGS = (4, 5)
SAMPLE = 20_000
FEATURES = 2_000


def swaps(text: str, groups: tuple[tuple[str, ...], ...] = GROUPS) -> str | None:
    """The text with every group name replaced by the next of its kind, or None if it names no group."""
    after = {name: kind[(i + 1) % len(kind)] for kind in groups for i, name in enumerate(kind)}
    out, n = re.subn(r"[A-Za-z]+", lambda m: after.get(m[0].lower(), m[0]), text)
    return out if n and out != text else None


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text each belongs to, without repeats."""
    words = Words(texts, punctuation=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes = np.concatenate([words.hashes, *(words.prefixes(n) for n in BEGINNINGS)]).view(np.int64)
    text = np.tile(text, 1 + len(BEGINNINGS))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def labelled_features(labelled: DataFrame, groups: tuple[tuple[str, ...], ...]) -> DataFrame:
    """(doc, toxic, swapped, hashes) of labelled texts (id, text, toxic) and of their copies with groups swapped."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                copies = [(i, s) for i, t in enumerate(part.to_pylist()) if (s := swaps(t, groups)) is not None]
                rows = np.array([*range(len(part)), *(i for i, _ in copies)], np.int64) + at
                both = pa.concat_arrays([part, pa.array([s for _, s in copies], pa.large_string())])
                hashes, text = features(both)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(both) + 1)).astype(np.int32)), pa.array(hashes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), batch.column(2).take(pa.array(rows)), pa.array(np.arange(len(both)) >= len(part)), lists],
                    ["doc", "toxic", "swapped", "hashes"])

    return labelled.mapInArrow(extract, "doc long, toxic int, swapped boolean, hashes array<long>")


def blocks(x: np.ndarray, last: float, rows: int = 1000) -> Iterator[tuple[slice, np.ndarray]]:
    """Some rows at a time as floats, with a last column of ``last``, so that the whole matrix can stay in small integers."""
    for at in range(0, len(x), rows):
        part = x[at:at + rows].astype(float)
        yield slice(at, at + rows), np.column_stack([part, np.full(len(part), last)])


def fit(x: np.ndarray, y: np.ndarray, times: np.ndarray, differences: np.ndarray, fairness: float, ridge: float = 0.2, steps: int = 60) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic model by Newton's method; row i of ``x`` stands for ``times[i]`` rows.

    Minimises the mean log loss, plus half of ``ridge`` times the squared weights over the
    number of rows, plus ``fairness`` times the mean squared score difference.
    Raises :class:`UnfinishedFit` if the weights still move after ``steps`` steps.
    """
    size = x.shape[1] + 1
    fixed = np.eye(size) * ridge / times.sum()
    for _, part in blocks(differences, 0):
        fixed += 2 * fairness * part.T @ part / len(differences)
    w = np.zeros(size)
    for _ in range(steps):
        gradient, curvature = fixed @ w, fixed.copy()
        for at, part in blocks(x, 1):
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            gradient += part.T @ (times[at] * (p - y[at])) / times.sum()
            curvature += (part * (times[at] * p * (1 - p))[:, None]).T @ part / times.sum()
        step = np.linalg.solve(curvature, gradient)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            return w
    raise UnfinishedFit(f"the toxicity model still moves by {np.abs(step).max():.2g} after {steps} steps")


def train(docs: DataFrame, labels: DataFrame, groups: tuple[tuple[str, ...], ...] = GROUPS, fairness: float = 1.0,
          sample: int = SAMPLE, most: int = FEATURES, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Sorted feature hashes and their weights (the intercept is last), from labelled documents (doc_id, toxic).

    At most ``sample`` labelled documents are used, a seeded choice, and the
    ``most`` words and beginnings that tell best between the classes there.
    Without both classes the model has no feature.
    """
    chosen = labels.select("doc_id", F.col("toxic").cast("int")).dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(sample)
    chosen = labels.sparkSession.createDataFrame(chosen.toPandas(), chosen.schema)
    rows = labelled_features(docs.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), "text", "toxic"), groups).persist()
    n = {r.toxic: r.n for r in rows.where("not swapped").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    if not bad or not good:
        rows.unpersist()
        return np.zeros(0, np.int64), np.array([np.log((bad + 1) / (good + 99))])
    # excess of a feature's share among toxic texts over its share among the others, in standard errors
    shares = (rows.where("not swapped").select("toxic", F.explode("hashes").alias("hash")).groupBy("hash")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    p, q, both = F.col("t") / bad, F.col("c") / good, (F.col("t") + F.col("c")) / (bad + good)
    score = (p - q) / F.sqrt(both * (1 - both) * (1 / bad + 1 / good) + F.lit(1e-9))
    best = shares.where("t >= 3").select("hash", score.alias("score")).where("score > 4").orderBy(F.desc("score"), "hash").limit(most).toPandas()
    vocabulary = np.sort(best["hash"].to_numpy(np.int64))
    known = F.array(*map(F.lit, vocabulary.tolist())) if len(vocabulary) else F.array().cast("array<long>")
    held = rows.select("doc", "toxic", "swapped", F.array_intersect("hashes", known).alias("hashes")).orderBy("doc", "swapped").toPandas()
    rows.unpersist()
    # texts with the same features and label are one row, so the matrix stays small
    places = [np.searchsorted(vocabulary, np.sort(h)).astype(np.int32) for h in held.pop("hashes")]
    copies = held["swapped"].to_numpy(bool)
    rows_of = Counter((t, h.tobytes()) for t, h, copy in zip(held["toxic"], places, copies, strict=True) if not copy)
    x = np.zeros((len(rows_of), len(vocabulary)), np.int8)
    for i, (_, h) in enumerate(rows_of):
        x[i, np.frombuffer(h, np.int32)] = 1
    differences = np.zeros((copies.sum(), len(vocabulary)), np.int8)
    for i, at in enumerate(np.flatnonzero(copies)):
        differences[i, places[at]] += 1
        differences[i, places[at - 1]] -= 1
    return vocabulary, fit(x, np.array([t for t, _ in rows_of]), np.array([*rows_of.values()], float), differences, fairness)


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], name: str = "score", text_col: str = "text") -> DataFrame:
    """Add ``name``, from 0 to 1: how likely the whole text is toxic.  Null and empty texts score as texts without a known word."""
    vocabulary, weights = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), weights[-1])
        for at, part in slices(texts):
            words = Words(part, punctuation=True)
            owner = np.repeat(np.arange(len(part)), np.diff(words.first))
            seen = []
            for hashes in (words.hashes, *(words.prefixes(n) for n in BEGINNINGS)):
                place = np.searchsorted(vocabulary, hashes.view(np.int64))
                hit = np.flatnonzero(np.append(vocabulary, 0)[place] == hashes.view(np.int64)) if len(vocabulary) else []
                hit = np.asarray(hit, np.int64)
                hit = hit[place[hit] < len(vocabulary)]
                seen.append(owner[hit] * (len(vocabulary) + 1) + place[hit])
            once = np.unique(np.concatenate(seen))
            out[at:at + len(part)] += np.bincount(once // (len(vocabulary) + 1), weights[once % (len(vocabulary) + 1)], len(part))
        return pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return docs.withColumn(name, score(text_col))


def toxicity_scores(spark: SparkSession, tables: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is never learned from."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = with_toxicity(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
