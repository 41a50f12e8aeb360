"""Pack tokenised documents into fixed-length sequences, online and in bounded space.

Each partition keeps a fixed number of open windows.  A document goes whole to
the window it fills best.  When none has room, the fullest is topped up with the
document's beginning and emitted, and the rest of the document goes on.  What is
still open at the end is packed once more across partitions, in the same way
with a single window.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tokens import column_encoder, default_tokenizer
from courtside.llm.words import slices
from courtside.session import cut_lineage

Piece = tuple[int | None, int, int, bytes]
PIECES = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long, open boolean"
MERGED = 1 << 29


class Windows:
    """A fixed number of open windows, each a list of (doc_id, start, doc_tokens, ids) and its free room."""

    def __init__(self, length: int, most: int) -> None:
        self.length, self.most = length, most
        self.room: list[tuple[int, int]] = []  # (free ids, window), sorted
        self.pieces: dict[int, list[Piece]] = {}
        self.begun = 0

    def add(self, doc_id: int | None, start: int, total: int, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document or a part of one (4 bytes an id); yields the windows that are full."""
        while ids:
            size = len(ids) // 4
            at = bisect_left(self.room, (size, -1))  # the least room that suffices
            if at == len(self.room) and len(self.room) < self.most:
                self.pieces[self.begun] = []
                insort(self.room, (self.length, self.begun))
                self.begun += 1
                at = bisect_left(self.room, (min(size, self.length), -1))
            elif at == len(self.room):
                at = 0  # the fullest
            free, window = self.room.pop(at)
            put = min(size, free)
            self.pieces[window].append((doc_id, start, total, ids[:put * 4]))
            if put == free:
                yield self.pieces.pop(window)
            else:
                insort(self.room, (free - put, window))
            ids, start = ids[put * 4:], start + put


def _rows(sequences: Iterator[tuple[list[Piece], bool]], task: int, batch: int = 4000) -> Iterator[pa.RecordBatch]:
    """Number sequences within a task's own range and lay their pieces end to end."""
    columns: list[list] = [[] for _ in range(7)]
    for k, (pieces, still_open) in enumerate(sequences):
        offset = 0
        for doc_id, start, total, ids in pieces:
            for column, value in zip(columns, (doc_id, start, total, ids, (task << 33) + k, offset, still_open), strict=True):
                column.append(value)
            offset += len(ids) // 4
        if len(columns[0]) >= batch:
            yield _batch(columns)
            columns = [[] for _ in range(7)]
    yield _batch(columns)


def _batch(columns: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      [f.split()[0] for f in PIECES.split(", ")])


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, windows: int = 32, merged: int = 128,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All token ids of all documents as pieces of sequences of at most ``length`` ids.

    Returns per piece: doc_id, start (ids of the document before it), doc_tokens,
    ids (little-endian unsigned 32-bit), sequence_id and offset.  ``end_id``
    closes each document, so null and empty texts have one id.  Only the last
    sequence of every ``merged`` partitions can be shorter than ``length``.
    Rows with equal ids are separate documents.
    """

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, space = column_encoder(tokenizer), Windows(length, windows)

        def sequences() -> Iterator[tuple[list[Piece], bool]]:
            for batch in batches:
                for at, texts in slices(batch.column(1)):
                    ids, offsets = encoder.encode(texts, end_id)
                    data = ids.astype("<u4").tobytes()
                    for doc_id, a, b in zip(batch.column(0).slice(at, len(texts)).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                        for full in space.add(doc_id, 0, b - a, data[4 * a:4 * b]):
                            yield full, False
            for left in space.pieces.values():
                yield left, True

        yield from _rows(sequences(), TaskContext.get().partitionId())

    def merge(left: pa.Table) -> pa.Table:
        space = Windows(length, 1)
        left = left.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])

        def sequences() -> Iterator[tuple[list[Piece], bool]]:
            for row in left.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist():
                for full in space.add(*row.values()):
                    yield full, False
            for last in space.pieces.values():
                yield last, False

        task = left["sequence_id"][0].as_py() >> 33
        return pa.Table.from_batches(_rows(sequences(), task + MERGED))  # the first pass numbers tasks below this

    packed = cut_lineage(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(first_pass, PIECES))
    left = packed.where("open")
    rest = left.groupBy(F.floor(F.shiftright("sequence_id", 33) / merged)).applyInArrow(merge, PIECES)
    return packed.where("not open").unionByName(rest).drop("open")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 ids, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
