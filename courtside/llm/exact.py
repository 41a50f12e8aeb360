"""Exact deduplication as a stream with keyed state on disk.

Arriving rows carry only a digest of their text, its length, the document's id
and where its content lies (file and row).  A streaming aggregation without
watermark keeps one state row per digest for good, in RocksDB, so that later
arrivals meet every earlier one.  Where a digest came more than once, the texts
themselves are compared, byte by byte, with that of the document that stays.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import fresh_dir

#: State lives in RocksDB, whose many small stores shouldn't reserve disk ahead.
STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
MARKS = ("keep_id", "group_size", "kept", "text_sha256")
ARRIVAL = "digest string, n_bytes long, entry struct<id: long, file: string, row: long>"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def located(docs: DataFrame, id_col: str) -> DataFrame:
    """Add ``_entry``: id, file and row of each document.

    Documents that don't come straight from files are written to shared storage first.
    """
    place = F.struct(F.col(id_col).cast("long").alias("id"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn("_entry", place)
    except AnalysisException:
        path = fresh_dir(docs.sparkSession, "contents")
        docs.write.parquet(path)
        return docs.sparkSession.read.schema(docs.schema).parquet(path).withColumn("_entry", place)


def remember(spark: SparkSession, arrivals: str, state: str) -> None:
    """Take in what has newly arrived in the folder ``arrivals``; ``state`` keeps what was seen, over any number of runs."""
    before = {name: spark.conf.get(name, None) for name in STORE}
    for name, value in STORE.items():
        spark.conf.set(name, value)
    try:
        seen = (spark.readStream.schema(ARRIVAL).parquet(arrivals).groupBy("digest", "n_bytes")
                .agg(F.max("entry").alias("keeper"), F.count(F.lit(1)).alias("copies")))
        seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def remembered(spark: SparkSession, state: str) -> DataFrame:
    """The state as a table: digest, n_bytes, keeper (id, file, row) and copies."""
    kept = spark.read.format("statestore").load(state)
    names = kept.schema["value"].dataType.names
    return kept.select("key.digest", "key.n_bytes", F.col("value")[names[0]].alias("keeper"), F.col("value")[names[1]].alias("copies"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their bytes are; null counts as empty.  Of equal
    texts the row with the largest id stays; among rows with that id, or without
    any id, the one that lies last in the files.  ``docs`` may hold no row, and
    any further columns; those named like a result give way to it.  Different
    texts with one digest stop the job.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = located(docs, id_col).withColumn("text_sha256", digest(text))
    arrivals, state = fresh_dir(spark, "arrivals"), fresh_dir(spark, "seen")
    rows.select(F.col("text_sha256").alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"), F.col("_entry").alias("entry")).write.parquet(arrivals)
    remember(spark, arrivals, state)
    repeated = remembered(spark, state).where("copies > 1").select(F.col("digest").alias("text_sha256"), "keeper", "copies")
    contents = rows.select("text_sha256", text.alias("_keeper_text"), "_entry")
    keepers = (contents.join(repeated, "text_sha256").where(F.col("_entry") >= F.col("keeper"))
               .select("text_sha256", "_keeper_text", "keeper", F.col("copies").alias("_copies")))
    met = rows.join(keepers, "text_sha256", "left")
    alike = F.when(text == F.col("_keeper_text"), F.col("keeper")).otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")))
    stays = F.when(F.col("_copies").isNull(), F.col("_entry")).otherwise(alike)
    return (met.withColumn("_stays", stays)
            .select(*(F.col(c) for c in docs.columns if c not in MARKS), F.col("_stays.id").alias("keep_id"), F.coalesce("_copies", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("_stays") == F.col("_entry")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return mark_copies(spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
