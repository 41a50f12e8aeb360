"""From raw documents to packed training sequences.

Each stage takes what the one before kept.  ``run`` writes every stage's result
to shared storage and reads it back, so a lost executor costs one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.exact import mark_copies
from courtside.llm.mixing import mix_sources
from courtside.llm.near import near_duplicates
from courtside.llm.packing import pack
from courtside.llm.quality import resample
from courtside.llm.tokens import default_tokenizer
from courtside.session import cut_lineage


def apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns that a stage works on, and all others in one, where no result of the stage can meet them."""
    others = [F.col(c) for c in docs.columns if c not in used] or [F.lit(None).cast("int").alias("none")]
    return docs.select(*used, F.struct(*others).alias("_others"))


def together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    others = rows.schema["_others"].dataType.names
    return rows.select(*(F.col("_others")[c].alias(c) if c in others else F.col(c) for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality resampling takes."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return together(resample(apart(docs, "doc_id", "text"), labels).where("sampled"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return together(mark_copies(apart(docs, "doc_id", "text")).where("kept"), docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose members share four fifths of their shingles with another."""
    return docs.join(near_duplicates(docs, percent=80).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sources in proportion to the root of their size, so that small ones gain; a document comes up to three times."""
    mixed = mix_sources(apart(docs, "doc_id", "text", "source"), lambda sources: sources.withColumn("weight", F.sqrt("source_size")))
    return together(mixed.where("repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of sequences of 2048 token ids."""
    return pack(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact", distinct_documents),
    ("near", dissimilar_documents),
    ("mix", mixed_documents),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables))
    return docs
