"""Near-duplicate groups by MinHash, banding and connected components.

A document is the set of its five-word shingles.  Minima of universal hashes of
the set are cut into bands; documents that agree in a band are candidates.  In
each bucket of candidates one document is compared with the others on full sets,
never all with all: the links found join documents into components.  Where
buckets still hold several components, a link between two of them must show in
the rarest shingles of the smaller one's document, so only documents that hold
one of these are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.words import BASE, Words, mix, slices
from courtside.session import cut_lineage, small_batches

SHINGLE = 5
BANDS, ROWS = 38, 7
SEED = 20_011


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words none."""
    hashes, first = Words(texts).ngrams(SHINGLE)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(hashes[a:b])


def band_keys(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """One key per band from the minima of the universal hashes factor * x + term (modulo 2^32)."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[at:at + 2048, None] * factors + terms).min(axis=0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.astype(np.uint64).reshape(ROWS, BANDS):
        keys = mix(keys * BASE + row)
    return keys.view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_shingles, same, bands): ``same`` is equal for equal sets, ``bands`` has the band keys."""
    draws = np.random.default_rng(SEED)
    factors = draws.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
    terms = draws.integers(0, 2**32, BANDS * ROWS, np.uint32)
    powers = mix(np.arange(1, 3, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                sizes, same, bands = [], [], []
                for s in shingle_sets(texts):
                    sizes.append(len(s))
                    # two independent sums over the set stand for it
                    same.append(b"".join(mix(s ^ p).sum(dtype=np.uint64).tobytes() for p in powers))
                    bands.append(band_keys(s, factors, terms))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), pa.array(np.concatenate(bands)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), lists],
                                                 ["doc_id", "n_shingles", "same", "bands"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(sign, "doc_id long, n_shingles long, same binary, bands array<long>")


def linked(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full sets have 100 * intersection >= percent * union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            ids = batch.column(0).to_pylist()
            for at, texts in slices(batch.column(3)):
                for i, right in enumerate(shingle_sets(texts), at):
                    if ids[i] != last:
                        last, left = ids[i], next(shingle_sets(batch.column(2).slice(i, 1).cast(pa.large_string())))
                    common = len(np.intersect1d(left, right, assume_unique=True))
                    keep[i] = 100 * common >= percent * (len(left) + len(right) - common)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep))], ["a", "b"])

    a, b = (contents.select(F.col("doc_id").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def sizes_allow(a: str, b: str, percent: int) -> Column:
    """The union has at least the larger set, the intersection at most the smaller."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def unresolved(rows: DataFrame, components: DataFrame) -> DataFrame:
    """(rep, n_shingles, component) of the documents in buckets (band, rep, ...) that hold several components."""
    named = rows.join(components.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    several = named.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("band")
    return cut_lineage(named.join(several, "band").select("rep", "n_shingles", "component").distinct())


def pairs_by_rare_shingles(rows: DataFrame, components: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of the documents in ``rows``, every link between two components among them.

    A set of n shingles that is linked with one of m shares percent / (100 +
    percent) of n + m with it.  It so shares one of any n + 1 less that many of
    its own shingles, and those are taken that the fewest documents of larger
    components hold.  The member of the smaller component does the search.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                sets = list(shingle_sets(texts))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                                                 ["rep", "shingles"])

    sizes = components.groupBy("component").agg(F.count("*").alias("members"))
    members = (rows.join(sizes, "component", "left")
               .select("rep", F.col("n_shingles").alias("n"), F.struct(F.coalesce("members", F.lit(0)).alias("members"), "component").alias("part")))
    sets = contents.join(members.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(shingles, "rep long, shingles array<long>")
    held = cut_lineage(sets.join(members, "rep").select("rep", "n", "part", F.explode("shingles").alias("shingle")))
    # a shingle that no larger component holds finds nothing, which makes it the best to search by
    spread = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.max("part").alias("largest"))
    rarest = Window.partitionBy("rep").orderBy("cost", "shingle")
    search = (held.join(spread, "shingle").withColumn("cost", F.when(F.col("largest") > F.col("part"), F.col("holders")).otherwise(0))
              .withColumn("left", F.col("n") + 1 - F.row_number().over(rarest)).where("cost > 0").where(100 * F.col("left") >= percent * F.col("n"))
              .select("shingle", F.col("rep").alias("a"), F.col("n").alias("n_a"), F.col("part").alias("part_a"), "left"))
    return (search.join(held, "shingle").where("part > part_a").where(sizes_allow("n_a", "n", percent))
            .where((100 + percent) * F.col("left") >= percent * (F.col("n_a") + F.col("n")))
            .select(F.least("a", "rep").alias("a"), F.greatest("a", "rep").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (smallest id reachable by links) and kept.

    Two documents are linked when their shingle sets have ``percent`` or more of
    their union in common.  Texts without words, null or not, are linked with
    nothing, and so are rows without an id, which are kept.  Equal rows count as
    one document.
    """
    with small_batches(docs.sparkSession):
        signed = cut_lineage(signatures(docs, id_col, text_col))
        sets = signed.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("rep"))
        own = cut_lineage(signed.where("doc_id is not null").join(sets, "same", "left").select(
            "doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep"), F.when((F.col("rep") == F.col("doc_id")), F.col("bands")).alias("bands")))
        # buckets of a band with two or more different sets
        rows = own.where("bands is not null").dropDuplicates(["doc_id"]).select("rep", "n_shingles", F.explode("bands").alias("band"))
        shared = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
        rows = cut_lineage(rows.join(shared, "band"))
        # who meets many others stands in the middle of its group
        known = cut_lineage(rows.groupBy("rep").agg(F.sum("n").alias("met")))
        contents = cut_lineage(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                               .join(known.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi"))
        if contents.count() > known.count():  # texts are sorted by id only where ids repeat
            contents = cut_lineage(contents.dropDuplicates(["doc_id"]))
        rows = rows.join(known, "rep").select("band", "rep", "met", "n_shingles")
        # the middle of each bucket meets all its others
        order = Window.partitionBy("band").orderBy(F.desc("met"), "rep")
        middle = rows.withColumn("place", F.row_number().over(order)).where("place = 1").select("band", F.col("rep").alias("a"), F.col("n_shingles").alias("n_a"))
        pairs = (rows.join(middle, "band").where("rep <> a").where(sizes_allow("n_a", "n_shingles", percent))
                 .select(F.least("a", "rep").alias("a"), F.greatest("a", "rep").alias("b")).distinct())
        components = connected_components(linked(pairs, contents, percent))
        links = linked(pairs_by_rare_shingles(unresolved(rows, components), components, contents, percent), contents, percent)
        components = connected_components(links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    found = own.join(components.withColumnRenamed("node", "rep"), "rep", "left").withColumn("rep", F.coalesce("component", "rep"))
    found = found.select("doc_id", "n_shingles", F.col("rep").alias("component_id"), (F.col("doc_id") == F.col("rep")).alias("kept"))
    return found.unionByName(signed.where("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept")))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
