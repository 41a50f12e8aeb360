"""Versioned snapshots of small views that streams and merges derive from other tables.

A view is a folder of complete snapshots ``v=<n>``; the current one is the
highest-numbered snapshot whose write committed (Spark writes ``_SUCCESS`` when
a job commits), so a reader never sees a half-written view.  Streams number
versions by micro-batch, which makes their writes idempotent on replay.  Tables
that grow with the input are kept by their changes instead
(:mod:`courtside.sources.changes`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the JVM view that makes its paths."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of ``table`` whose snapshot finished writing, ascending."""
    fs, jvm = filesystem(spark, table)
    root = jvm.org.apache.hadoop.fs.Path(table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            try:
                v = int(name[2:])
            except ValueError:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath().toString() + "/_SUCCESS")):
                out.append(v)
    return sorted(out)


def snapshot_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:09d}"


def read_version(spark: SparkSession, table: str, schema: StructType | None,
                 below: int | None = None) -> tuple[int, DataFrame]:
    """The newest committed snapshot (optionally older than ``below``), or an empty frame."""
    vs = [v for v in committed_versions(spark, table) if below is None or v < below]
    if not vs:
        if schema is None:
            raise FileNotFoundError(f"no committed snapshot in {table}")
        return 0, spark.createDataFrame([], schema)
    v = vs[-1]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return v, reader.parquet(snapshot_path(table, v))


def write_version(df: DataFrame, table: str, version: int) -> DataFrame:
    path = snapshot_path(table, version)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_by_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (an aggregate, no window)."""
    rest = [c for c in rows.columns if c not in key and c not in order]
    g = rows.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_r"))
    return g.select(*key, *[F.col(f"_r.{c}").alias(c) for c in order + rest]).select(*rows.columns)


def merge_latest(current: DataFrame, incoming: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Rows of ``incoming`` strictly newer than the stored row of their key (latest per key).

    An incoming row with an older or equal order never replaces a stored one.
    """
    inc = latest_by_key(incoming.select(*current.columns), key, order)
    cur = current.select(*key, F.struct(*order).alias("_cur"))
    newer = inc.join(cur, key, "left").where(F.col("_cur").isNull() | (F.struct(*order) > F.col("_cur")))
    return newer.drop("_cur")


def current(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    return read_version(spark, table, schema)[1]
