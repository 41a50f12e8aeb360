"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share the nodes of these turns.  A
node is known by a hash of all its turns, so no text moves after the first pass.
Totals of subtrees are rolled up in bands of fixed height: a node counts towards
its ancestors within its band only, and the totals of a band's roots then go on
to the band above.  Roots of bands form a tree of their own that is rolled up
the same way, so rounds grow with the logarithm of the longest conversation and
no node is copied more than ``BAND`` times a round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import cut_lineage

BAND = 8
NODE = ["x", "y"]
#: Ids of one node that are joined to a piece of text before they meet in one place.
PIECE_IDS = 4096


def carried(rows: DataFrame, totals: DataFrame, own: str, name: str) -> DataFrame:
    """Add ``name``: of the conversation's earlier stretches, the sum or exclusive or (``own``) of their ``total``.

    Only conversations cut into several stretches have any, at most two for each
    stretch of the table.
    """
    several = Window.partitionBy("conv_id")
    earlier = several.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (totals.withColumn("_parts", F.count("*").over(several)).where("_parts > 1")
              .select("conv_id", "part", F.expr(own).over(earlier).alias(name)))
    return rows.join(before, ["conv_id", "part"], "left").withColumn(name, F.coalesce(name, F.lit(0)))


def with_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, x, y, n_bytes) per turn: ``x`` and ``y`` stand for the conversation up to and with this turn.

    Conversations are cut into stretches of equal size, so a very long one is
    spread over many tasks.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    hashed = cut_lineage(turns.select(F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
                                      F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).cast("long").alias("n_bytes")).where("turn is not null"))
    parts = cut_lineage(hashed.repartitionByRange("conv_id", "turn", "a", "b").withColumn("part", F.spark_partition_id()))
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "a", "b")
    sizes = parts.groupBy("conv_id", "part").agg(F.count("*").alias("total"))
    placed = carried(parts, sizes, "sum(total)", "_before").withColumn("depth", F.row_number().over(order) + F.col("_before"))
    placed = placed.select("conv_id", "part", "depth", "n_bytes", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("depth", "b", "a").alias("b"))
    order = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    for of, to in zip("ab", NODE, strict=True):
        xors = placed.groupBy("conv_id", "part").agg(F.bit_xor(of).alias("total"))
        placed = carried(placed, xors, "bit_xor(total)", "_before").withColumn(to, F.bit_xor(of).over(order).bitwiseXOR(F.col("_before"))).drop("_before")
    return placed.select("conv_id", "depth", *NODE, "n_bytes")


def above(paths: DataFrame, step: int) -> DataFrame:
    """(x, y, above): each node at a multiple of ``step``, and the nodes over it in its band, the band's root first."""
    level = paths.where(F.col("depth") % step == 0).withColumn("level", (F.col("depth") / step).cast("long"))
    band = F.floor((F.col("level") - 1) / BAND)
    # the last node of a band is also the root of the next
    bands = F.when(F.col("level") % BAND == 0, F.array(band, band + 1)).otherwise(F.array(band))
    rows = level.withColumn("band", F.explode(bands))
    earlier = Window.partitionBy("conv_id", "band").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    root = F.array(F.struct(*(F.lit(0).cast("long").alias(c) for c in NODE)))
    over = F.collect_list(F.struct(*NODE)).over(earlier)
    rows = rows.withColumn("above", F.when(F.col("band") == 0, F.concat(root, over)).otherwise(over)).where(F.col("band") == band)
    return rows.groupBy(*NODE).agg(F.any_value("above").alias("above"))


def rolled_up(nodes: DataFrame, paths: DataFrame, values: list[str], deepest: int, step: int = 1) -> DataFrame:
    """(x, y, *values): for ``nodes`` at multiples of ``step``, the sums over their subtrees."""
    sums = [F.sum(v).alias(v) for v in values]
    if deepest < step:
        return nodes.select(*NODE, *values)
    linked = cut_lineage(nodes.join(above(paths, step), NODE, "left"))
    is_root = F.col("depth") % (step * BAND) == 0
    inner = linked.where(~is_root)
    # what lies between a band's root and the next roots counts as the root's own
    own = linked.where(is_root).select(*NODE, "depth", *values)
    top = F.get("above", 0)
    gathered = inner.select(*(top[c].alias(c) for c in NODE), F.lit(None).cast("long").alias("depth"), *values)
    roots = own.unionByName(gathered).groupBy(*NODE).agg(F.max("depth").alias("depth"), *sums)
    done = cut_lineage(rolled_up(cut_lineage(roots), paths, values, deepest, step * BAND))
    whole = linked.where(is_root).select(*NODE, "above").join(done, NODE)
    # the band's root has its total already
    parts = (inner.select(F.explode(F.concat(F.slice("above", 2, BAND), F.array(F.struct(*NODE)))).alias("n"), *values)
             .unionByName(whole.select(F.explode(F.slice("above", 2, BAND)).alias("n"), *values)))
    return parts.groupBy("n.x", "n.y").agg(*sums).unionByName(done)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    x, y: the node (0, 0: the root, which has no turns); conv_id: its smallest
    conversation, whose first ``depth`` turns it stands for; parent_conv_id: its
    parent's; n_convs: conversations that begin so; n_children; n_leaves: nodes
    without children in its subtree, itself included; saved_tokens: bytes of last
    turns that are stored once instead of once per conversation, in its subtree.

    Null roles and texts count as empty.  Turns are ordered by ``turn``; repeated
    ones stay, in an order that depends on their text alone.  A row without a
    ``turn`` only says that its conversation exists.  No rows give no nodes.
    """
    paths = cut_lineage(with_paths(turns))
    return nodes_of(paths, turns.select(F.col("conv_id").cast("long")).distinct())


def nodes_of(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_trie` from the rows of :func:`with_paths` and all conversation ids."""
    zero = [F.lit(0).cast("long").alias(c) for c in NODE]
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*zero, F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("n_bytes"))
    nodes = paths.groupBy(*NODE).agg(F.min("depth").cast("long").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                     F.min("n_bytes").alias("n_bytes")).unionByName(root)
    parents = above(paths, 1).select(*NODE, F.element_at("above", -1).alias("p"))
    nodes = cut_lineage(nodes.join(parents, NODE, "left"))
    children = nodes.where("p is not null").groupBy("p.x", "p.y").agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = cut_lineage(nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_bytes")))
    values = ["n_leaves", "saved_tokens"]
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = rolled_up(nodes.select(*NODE, "depth", *values), paths, values, deepest)
    names = nodes.select(F.struct(*NODE).alias("p"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop(*values).join(totals, NODE).join(names, "p", "left")
            .select(*NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))


def ends(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, x, y): the node at which each conversation ends, the root for those without turns."""
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last"))
    return conversations.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in NODE))


def id_digests(members: DataFrame) -> DataFrame:
    """(x, y, ends_sha256): the SHA-256 of each node's conversation ids, ascending, with commas between.

    The ids are sorted over all tasks and joined to pieces; only the pieces of
    one node meet, and pass one after the other.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PIECE_IDS):
                rows = pa.Table.from_batches([batch.slice(at, PIECE_IDS)])
                rows = rows.append_column("id", rows["conv_id"].cast(pa.string()))
                joined = rows.group_by(NODE, use_threads=False).aggregate([("conv_id", "min"), ("id", "list")])
                yield pa.RecordBatch.from_arrays([*(joined[c].combine_chunks() for c in (*NODE, "conv_id_min")),
                                                  pc.binary_join(joined["id_list"].combine_chunks(), ",")], [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for x, y, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (x, y) == node:
                    state.update(b",")
                else:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (x, y), hashlib.sha256()
                state.update(ids.encode())
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), row, strict=True)) for row in out])
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*node, state.hexdigest()), strict=True))])

    pieces = (members.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(join, "x long, y long, first long, ids string"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "x long, y long, ends_sha256 string")


def described_trie(turns: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_trie` with ``ends_sha256``, a digest of the conversations that end at each."""
    paths = cut_lineage(with_paths(turns))
    conversations = cut_lineage(turns.select(F.col("conv_id").cast("long")).distinct())
    digests = id_digests(ends(paths, conversations))
    nothing = hashlib.sha256().hexdigest()
    return (nodes_of(paths, conversations).join(digests, NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))).drop(*NODE))
