"""Near-duplicate vectors by a subspace pigeonhole join.

Vectors are rotated and cut into blocks of ``BLOCK`` dimensions.  If two vectors
are close, their squared distance in some block is at most the block's share of
the whole.  In each block a vector is entered into its own cell of space (the
signs of its coordinates) and into those beyond nearby borders, as far as its
budget of squared distance goes, so close vectors meet in a cell.  Vectors that
meet are compared by a sketch of 128 signs first, and those left exactly.

Vectors so close to one hub that any two of them must be linked form a ball;
these links are counted without comparing them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.session import cut_lineage

BLOCK = 21
#: With one rotation a block needs its whole share of the squared distance to find every pair; several need far less.
#: At 64 dimensions a pair at exactly 0.9 is missed with a probability of 2e-4, one at 0.92 of 6e-6, one at 0.95 of 2e-10.
ROTATIONS, SHARE = 4, 1 / 16
SKETCH = 128
SEED = 1712


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Rows of doubles of length 1, short vectors filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def cells(points: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell): each point's cell, and those it reaches by crossing borders whose squared distances add up to ``budget`` at most."""
    order = np.argsort(np.abs(points), axis=1)
    cost = np.take_along_axis(points, order, axis=1) ** 2
    row, spent = np.arange(len(points)), np.zeros(len(points))
    cell = (points > 0) @ (1 << np.arange(points.shape[1]))
    for j in range(points.shape[1]):
        more = spent + cost[row, j] <= budget
        if not more.any():
            break
        over = row[more]
        row, cell, spent = (np.concatenate(c) for c in ((row, over), (cell, cell[more] ^ (1 << order[over, j])), (spent, spent[more] + cost[over, j])))
    return row, cell


class Space:
    """The rotations of one search: blocks, their budget and the sketch."""

    def __init__(self, dims: int, least: float) -> None:
        draws = np.random.default_rng(SEED)
        self.dims, self.size = dims, min(BLOCK, dims)
        self.blocks = [q[:, at:at + self.size] for q in (np.linalg.qr(draws.standard_normal((dims, dims)))[0] for _ in range(ROTATIONS))
                       for at in range(0, dims - self.size + 1, self.size)]
        # two vectors meet between them, at half the way, and each pays for its own borders
        self.budget = SHARE * 2 * (1 - least) * self.size / dims / 4
        self.planes = draws.standard_normal((dims, SKETCH))
        angle = np.arccos(least) / np.pi
        self.most_signs = int(SKETCH * angle + 5 * np.sqrt(SKETCH * angle * (1 - angle)) + 1)

    def sketch(self, points: np.ndarray) -> list[pa.Array]:
        signs = np.packbits(points @ self.planes > 0, axis=1).view(np.int64)
        return [pa.array(signs[:, i]) for i in range(SKETCH // 64)]

    def entered(self, points: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) over all blocks."""
        found = [cells(points @ b, budget) for b in self.blocks]
        return np.concatenate([row for row, _ in found]), np.concatenate([cell + (i << self.size) for i, (_, cell) in enumerate(found)])


def alike(a: str, b: str, most: int) -> Column:
    """Few enough signs differ in the sketches."""
    return F.bit_count(F.col(f"{a}.s0").bitwiseXOR(F.col(f"{b}.s0"))) + F.bit_count(F.col(f"{a}.s1").bitwiseXOR(F.col(f"{b}.s1"))) <= most


def compared(pairs: DataFrame, points: DataFrame, dims: int, least: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose cosine is ``least`` or more, in double precision."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (matrix(batch.column(i), dims) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array(np.einsum("ij,ij->i", left, right) >= least))

    a, b = (points.select(F.col("id").alias(n), F.col("vector").alias(f"v{n}")) for n in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "va", "vb").mapInArrow(keep, "a long, b long")


def entries(points: DataFrame, space: Space, budget: float) -> DataFrame:
    """(cell, id, ball, s0, s1) for every cell that a vector enters."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = matrix(part.column(2), space.dims)
                row, cell = space.entered(rows, budget)
                own = pa.RecordBatch.from_arrays([part.column(0), part.column(1), *space.sketch(rows)], ["id", "ball", "s0", "s1"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(cell), *own.columns], ["cell", "id", "ball", "s0", "s1"])

    return points.select("id", "ball", "vector").mapInArrow(enter, "cell long, id long, ball long, s0 long, s1 long")


def with_balls(points: DataFrame, space: Space, least: float) -> DataFrame:
    """Add ``ball``: a hub so near that all vectors of the ball are linked with each other, or the vector itself."""
    own = cut_lineage(entries(points.withColumn("ball", F.col("id")), space, 0.0))
    first = F.min(F.struct("id", "s0", "s1"))
    hubs = own.groupBy("cell").agg(first.alias("hub"), F.count("*").alias("n")).where("n > 1").select("cell", "hub")
    near = (own.alias("x").join(hubs, "cell").where("hub.id < x.id").where(alike("x", "hub", space.most_signs))
            .select(F.col("hub.id").alias("a"), F.col("x.id").alias("b")).distinct())
    # half the angle of a link, and a little less for rounding
    balls = compared(near, points, space.dims, np.sqrt((1 + least) / 2) + 1e-9).groupBy("b").agg(F.min("a").alias("ball"))
    return points.join(balls.withColumnRenamed("b", "id"), "id", "left").withColumn("ball", F.coalesce("ball", "id"))


def near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row of ``vectors``: vec_id, n_links, component_id (smallest id reachable by links) and kept.

    Two vectors are linked if their cosine is ``least`` or more.  Null and zero
    vectors and those that hold null or non-finite numbers are linked with
    nothing.  A shorter vector counts as filled up with zeros.  Equal vectors are
    compared once.  Rows without an id or with a repeated one stay as they are.
    """
    numbers = F.col(vector_col).cast("array<double>")
    sound = (F.forall(numbers, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
             & F.exists(numbers, lambda v: v != 0))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(sound, numbers).alias("vector"))
    rows = rows.withColumn("h1", F.xxhash64(F.lit(1), "vector")).withColumn("h2", F.xxhash64(F.lit(2), "vector"))
    usable = rows.where("vector is not null and vec_id is not null")
    points = cut_lineage(usable.groupBy("h1", "h2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    dims = points.agg(F.max(F.size("vector"))).first()[0] or 1
    space = Space(dims, least)
    points = cut_lineage(with_balls(points, space, least))
    cell_rows = entries(points, space, space.budget).repartition("cell")
    # in each cell, the vectors outside its largest ball meet all others
    balls = cell_rows.groupBy("cell", "ball").agg(F.count("*").alias("n"))
    largest = balls.groupBy("cell").agg(F.max(F.struct("n", "ball")).alias("most"), F.count("*").alias("balls")).where("balls > 1").select("cell", "most.ball")
    outside = cell_rows.join(largest.withColumnRenamed("ball", "_most"), "cell").where("ball <> _most").drop("_most")
    pairs = (outside.alias("x").join(cell_rows.alias("z"), "cell").where("x.ball <> z.ball").where(alike("x", "z", space.most_signs))
             .select(F.least("x.id", "z.id").alias("a"), F.greatest("x.id", "z.id").alias("b")).distinct())
    links = cut_lineage(compared(pairs, points, dims, least))
    within = points.where("ball <> id").select(F.col("ball").alias("a"), F.col("id").alias("b"))
    components = connected_components(links.unionByName(within)).withColumnRenamed("node", "id")
    copies = points.select("id", "copies")
    others = (links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).join(copies.withColumnRenamed("id", "b"), "b")
              .groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others")))
    together = points.groupBy("ball").agg(F.sum("copies").alias("together"))
    found = (points.select("h1", "h2", "id", "ball").join(together, "ball").join(others, "id", "left").join(components, "id", "left")
             .select("h1", "h2", (F.col("together") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    lone = rows.where("vector is null or vec_id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = usable.select("vec_id", "h1", "h2").join(found, ["h1", "h2"]).select("vec_id", "n_links", "component_id").unionByName(lone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
