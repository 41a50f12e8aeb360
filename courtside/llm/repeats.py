"""Remove every long byte string that occurs more than once, by sorting suffixes.

Sorting a suffix for every byte of a corpus would move each byte hundreds of
times.  Instead, each window of ``length`` bytes names the smallest hashed
k-mer in it, its anchor: equal windows have their anchor at the same place.
Windows that share an anchor lie in one stretch of text.  Equal stretches are
found by hash; of the stretches that differ but have an anchor's k-mer in
common, the suffixes from the anchor are sorted (multikey quicksort to a shallow
depth, blind tries for what still has a long prefix in common), and how far
neighbours agree on both sides tells which windows are repeated.

A passage that very many documents embed in different surroundings has as many
different stretches around the anchors at its edges.  These are not sorted in one
place: each is taken apart into the hashes of its windows, which Spark counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.words import BASE, INVERSE, mix, slices, text_bytes
from courtside.session import cut_lineage

KMER = 32
SHALLOW = 48
PLACE = np.uint64(2**30 - 1)
TOGETHER = 500
STRETCHES = "doc_id long, key long, stretch long, low int, high int, anchor int"


def stretches(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Of a column's texts: owner, key, stretch hash, first and last window start, and anchor, all places in the text.

    Rows with anchor -1 are byte spans from low to high that repeat within these
    texts; of stretches that repeat here one row each remains for comparison with others.
    """
    data, offsets = text_bytes(texts)
    n, reach = len(data), length - KMER + 1
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    powers = np.multiply.accumulate(np.full(n + 1, BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
    back = np.multiply.accumulate(np.full(n + 1, INVERSE))
    kmers = mix((sums[KMER:] - sums[:-KMER]) * back[:n - KMER + 1])
    ranked = np.full(-(-len(kmers) // reach) * reach, 2**64 - 1, np.uint64)
    ranked[:len(kmers)] = (kmers & ~PLACE) | np.arange(len(kmers), dtype=np.uint64)
    blocks = ranked.reshape(-1, reach)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - length + 1
    anchor = (np.minimum(after[:windows], before[reach - 1:reach - 1 + windows]) & PLACE).astype(np.int64)
    owner = np.searchsorted(offsets, np.arange(windows), "right") - 1
    inside = np.arange(windows) + length <= offsets[owner + 1]
    change = np.ones(windows, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])
    low = np.flatnonzero(change)
    high = np.append(low[1:], windows) - 1
    low, high = low[inside[low]], high[inside[low]]
    anchor, owner = anchor[low], owner[low]
    end = high + length
    stretch = mix((sums[end] - sums[low]) * back[low] + (high - low).astype(np.uint64))
    _, first, which, counts = np.unique(stretch, return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    keep = np.ones(len(low), bool)
    keep[again] = first[which[again]] == again
    # spans of stretches repeated here, joined where they touch
    begin, finish, of = low[again], end[again], owner[again]
    new = np.ones(len(again), bool)
    new[1:] = (of[1:] != of[:-1]) | (begin[1:] > finish[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(again)) - 1 if len(again) else np.zeros(0, np.int64)
    spans = (of[new], np.zeros(len(last)), np.zeros(len(last)), begin[new] - offsets[of[new]], finish[last] - offsets[of[new]], np.full(len(last), -1))
    start = offsets[owner]
    rows = (owner, kmers[anchor].view(np.int64), stretch.view(np.int64), low - start, high - start, anchor - start)
    return tuple(np.concatenate([r[keep], s.astype(np.int64)]) for r, s in zip(rows, spans, strict=True))


def common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def blind_trie_order(suffixes: list[bytes], group: list[int]) -> list[int]:
    """Order suffixes that agree far: the trie looks only at the bytes where they branch, then compares with one leaf."""
    root: list | int = group[0]
    same: dict[int, list[int]] = {group[0]: [group[0]]}
    for i in group[1:]:
        s, node = suffixes[i], root
        while isinstance(node, list):  # [depth, {byte: child}]
            children = node[1]
            node = children.get(s[node[0]] if node[0] < len(s) else -1) or next(iter(children.values()))
            node = node[0] if isinstance(node, tuple) else node
        depth = common(s, suffixes[node])
        if depth == len(s) == len(suffixes[node]):
            same[node].append(i)
            continue
        same[i] = [i]
        parent, at = None, root
        while isinstance(at, list) and at[0] < depth:
            parent, byte = at, s[at[0]] if at[0] < len(s) else -1
            at = at[1][byte][0]
        mine = s[depth] if depth < len(s) else -1
        if isinstance(at, list) and at[0] == depth:
            at[1][mine] = (i,)
            continue
        theirs = suffixes[node][depth] if depth < len(suffixes[node]) else -1
        branch = [depth, {theirs: (at,), mine: (i,)}]
        if parent is None:
            root = branch
        else:
            parent[1][byte] = (branch,)
    order, left = [], [root]
    while left:
        node = left.pop()
        if isinstance(node, list):
            left.extend(node[1][byte][0] for byte in sorted(node[1], reverse=True))
        else:
            order.extend(same[node])
    return order


def deep_shallow_order(suffixes: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """Lexicographic order of the suffixes."""
    order, left = [], [(list(range(len(suffixes))), 0)]
    while left:
        group, depth = left.pop()
        if len(group) < 2:
            order.extend(group)
        elif depth >= shallow:
            order.extend(blind_trie_order(suffixes, group))
        else:
            pivot = suffixes[group[len(group) // 2]][depth:depth + 1]
            parts: tuple[list[int], list[int], list[int]] = ([], [], [])
            for i in group:
                byte = suffixes[i][depth:depth + 1]
                parts[(byte >= pivot) + (byte > pivot)].append(i)
            # suffixes that end here are equal
            left += [(parts[2], depth), (parts[1], depth + 1 if pivot else shallow), (parts[0], depth)]
    return order


def repeated_windows(members: list[tuple[bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """For each (stretch, place of the anchor in it): ranges of window starts that also occur in another member."""
    right = [s[at:] for s, at in members]
    left = [s[:at][::-1] for s, at in members]
    found: list[list[tuple[int, int]]] = [[] for _ in members]

    def compare(group: list[int], agree: int) -> None:
        """Members that agree for ``agree`` bytes from the anchor on; their neighbours in the order of what stands before it agree longest."""
        group = sorted(group, key=left.__getitem__)
        for i, j in zip(group[:-1], group[1:], strict=True):
            earlier = common(left[i], left[j])
            if earlier + agree >= length:
                for k in (i, j):
                    at = members[k][1]
                    found[k].append((at - earlier, at - max(length - agree, 0)))

    order = deep_shallow_order(right)
    agree = [common(right[i], right[j]) for i, j in zip(order[:-1], order[1:], strict=True)] + [-1]
    open_groups: list[tuple[int, int]] = []  # (bytes in common, where it begins)
    for at, now in enumerate(agree):
        begin = at
        while open_groups and open_groups[-1][0] > now:
            depth, begin = open_groups.pop()
            compare(order[begin:at + 1], depth)
        if now >= 0 and (not open_groups or open_groups[-1][0] < now):
            open_groups.append((now, begin))
    return found


def window_hashes(pieces: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """For every window of ``length`` bytes within one of the byte strings: which string, where in it, and the window's hash."""
    data, offsets = text_bytes(pieces.cast(pa.large_binary()))
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    piece = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[piece] + place
    powers = np.multiply.accumulate(np.full(len(data) + 1, BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
    back = np.multiply.accumulate(np.full(len(data) + 1, INVERSE))
    return piece, place, mix((sums[start + length] - sums[start]) * back[start]).view(np.int64)


def _compared(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (key, alone, stretch, anchor, bytes) sorted by key.

        Gives the repeated windows of the stretches compared here (``alone`` is null),
        and every window of the others with its hash.
        """
        group: list[tuple[int, int, bytes]] = []
        key, out = None, ([], [], [], [])
        names = ["key", "stretch", "from", "to", "window"]

        def close() -> None:
            if len(group) > 1:
                for (stretch, _, _), ranges in zip(group, repeated_windows([(b, at) for _, at, b in group], length), strict=True):
                    for low, high in ranges:
                        for column, value in zip(out, (key, stretch, low, high), strict=True):
                            column.append(value)
            group.clear()

        def found() -> pa.RecordBatch:
            columns = [*(pa.array(c, pa.int64()) for c in out), pa.nulls(len(out[0]), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            apart = pc.is_valid(batch.column(1))
            single = batch.filter(apart)
            for at in range(0, len(single), 1000):
                some = single.slice(at, 1000)
                piece, place, hashes = window_hashes(some.column(4), length)
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(piece)), some.column(2).take(pa.array(piece)),
                                                  pa.array(place), pa.array(place), pa.array(hashes)], names)
            for k, _, stretch, at, data in zip(*(c.to_pylist() for c in batch.filter(pc.invert(apart)).columns), strict=True):
                if k != key:
                    close()
                    key = k
                group.append((stretch, at, data))
            if len(out[0]) > 10_000:
                yield found()
                out = ([], [], [], [])
        close()
        yield found()

    return compare


def counted_windows(windows: DataFrame) -> DataFrame:
    """Of rows (key, stretch, from, to, window), one for each window of a stretch: the runs of windows that another stretch of the key has too."""
    again = windows.groupBy("key", "window").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("key", "stretch").orderBy("from"))
    return (windows.join(again, ["key", "window"], "left_semi").withColumn("run", F.col("from") - place)
            .groupBy("key", "stretch", "run").agg(F.min("from").alias("from"), F.max("to").alias("to")).drop("run"))


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", together: int = TOGETHER) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, its UTF-8 bytes outside repeated strings.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in the documents; every occurrence goes.  Ids must be unique.
    Null counts as empty; shorter texts stay whole.

    Up to ``together`` different stretches around one anchor are sorted in one task;
    of more, the windows are counted.  The result is the same.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1), 1 << 20):
                owner, *rest = stretches(part, length)
                ids = batch.column(0).take(pa.array(owner + at))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, rest[:2]), *(pa.array(c.astype(np.int32)) for c in rest[2:])],
                                                 [f.split()[0] for f in STRETCHES.split(", ")])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w["key"], w["alone"], w["stretch"], w["anchor"] - w["low"], data[w["low"]:w["high"] + length])
                    for text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True) for data in [text.encode()] for w in wanted]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.binary()], strict=True)],
                                             ["key", "alone", "stretch", "anchor", "bytes"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, spans = (batch.column(i) for i in range(3))
            sizes, gone, runs, kept = [], [], [], []
            for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
                data, at, parts, n = text.encode(), 0, [], 0
                covered = -1
                for span in sorted(own or (), key=lambda s: (s["begin"], s["end"])):
                    if span["begin"] > covered:
                        parts.append(data[at:span["begin"]])
                        n += 1
                    covered = max(covered, span["end"])
                    at = covered
                parts.append(data[at:])
                kept.append(b"".join(parts))
                sizes.append(len(data))
                gone.append(len(data) - len(kept[-1]))
                runs.append(n)
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in (sizes, gone, runs)), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = cut_lineage(texts.mapInArrow(find, STRETCHES))
    distinct = cut_lineage(rows.where("anchor >= 0").groupBy("key", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "low", "high", "anchor")).alias("one")))
    shared = distinct.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    alone = F.when(F.col("n") > together, F.col("stretch")).alias("alone")
    wanted = (distinct.join(shared, "key").select("one.doc_id", F.struct("key", alone, "stretch", "one.low", "one.high", "one.anchor").alias("w"))
              .groupBy("doc_id").agg(F.collect_list("w").alias("wanted")))
    pieces = texts.join(wanted, "doc_id").select("text", "wanted").mapInArrow(cut_out, "key long, alone long, stretch long, anchor long, bytes binary")
    compared = cut_lineage(pieces.repartition("key", "alone").sortWithinPartitions("key").mapInArrow(
        _compared(length), "key long, stretch long, from long, to long, window long"))
    partly = (compared.where("window is null").drop("window").unionByName(counted_windows(compared.where("window is not null")))
              .groupBy("key", "stretch").agg(F.collect_set(F.struct("from", "to")).alias("ranges")))
    whole = distinct.where("copies > 1").select("key", "stretch", F.lit(True).alias("whole"))
    hits = partly.join(whole, ["key", "stretch"], "full")
    ranges = F.when(F.col("whole"), F.array(F.struct(F.col("low").cast("long").alias("from"), F.col("high").cast("long").alias("to")))).otherwise(
        F.transform("ranges", lambda r: F.struct((r["from"] + F.col("low")).alias("from"), (r["to"] + F.col("low")).alias("to"))))
    spans = (rows.where("anchor >= 0").join(hits, ["key", "stretch"]).select("doc_id", F.inline(ranges))
             .select("doc_id", F.col("from").alias("begin"), (F.col("to") + length).alias("end"))
             .unionByName(rows.where("anchor < 0").select("doc_id", F.col("low").cast("long").alias("begin"), F.col("high").cast("long").alias("end")))
             .groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a checksum of the rest."""
    cleaned = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
