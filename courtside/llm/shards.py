"""Token-id shards: a corpus as Parquet files of token lists, in order of document id.

Token ids come from a small vocabulary, so a dictionary page and bit-packed
indexes hold them in two bytes or less.  Row groups and pages are kept small
and sorted by id, and Parquet's page indexes say which ids each page holds:
readers fetch the tokens of some documents, or only the counts, without
reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.ordering import totals_before
from courtside.llm.tokens import column_encoder, default_tokenizer
from courtside.llm.words import slices
from courtside.session import fresh_dir

#: Texts encoded together; the more there are, the more words are looked up once.
SLICE_BYTES = 4_000_000
LAYOUT = {
    "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(2 << 20), "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10), "parquet.page.row.count.limit": "500", "compression": "zstd",
}


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of every whole text, in the rows' order; ``end_id`` closes each, null counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(tokenizer)
        for batch in batches:
            for at, texts in slices(batch.column(1), SLICE_BYTES):
                ids, offsets = encoder.encode(texts, end_id)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(np.diff(offsets)), lists], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token lists of all documents to a new folder ``path``; file and row order is ascending id, nulls first.

    Rows of one id stand next to each other; an empty table gives a folder without rows.
    """
    ordered = docs.select(id_col, text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col, text_col)
    tokenized(ordered, tokenizer, end_id, id_col, text_col).write.options(**LAYOUT).parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards' rows with the number of their file and their place in it; columns not selected aren't read."""
    return (spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(path)
            .select("*", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("file"), F.col("_metadata.row_index").alias("row")))


def with_crc32(rows: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """Put ``name`` in place of ``ids``: their unsigned CRC-32 as little-endian unsigned 32-bit integers."""
    kept = [f for f in rows.schema.fields if f.name != "ids"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            data, offsets = np.asarray(ids.values, "<u4").data.cast("B"), ids.offsets.to_numpy().astype(np.int64) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(crc, pa.int64())], [*(f.name for f in kept), name])

    return rows.mapInArrow(sums, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{name}` long"]))


def token_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token shards, and list from them where each document's tokens lie, with a checksum."""
    path = fresh_dir(spark, "token-shards")
    write_shards(spark.read.parquet(f"{tables}/documents.parquet"), path, default_tokenizer("byte_bpe_50k.json"))
    shards = read_shards(spark, path)
    return (totals_before(with_crc32(shards), "file", [F.col("row")], F.col("n_tokens"), "start", sizes=shards)
            .select("doc_id", "start", "n_tokens", "ids_crc32"))
