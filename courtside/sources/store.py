"""Stored tables: replace whole or by partition, and read back.

Tables are Parquet folders under a root the caller passes in.  Replacing a
table overwrites its folder, so a rerun after a failure rebuilds it from
nothing rather than adding to a half-written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def replace_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and return the stored rows.

    Returns the table as read back, with ``df``'s column order and types, so
    later steps read the written files instead of recomputing ``df``.
    """
    path = table_dir(root, name)
    if partition_by:
        # rows of one partition come together, in as many files as its size calls for
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return read_table(df.sparkSession, root, name, like=df)


def overwrite_partitions(df: DataFrame, root: str, name: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Rewriting one partition is idempotent: repeating it after a failure gives
    the same files, never doubled rows.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table_dir(root, name)))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether table ``name`` holds data (a committed plain write or any partition)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(table_dir(root, name))
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    if fs.exists(jvm.org.apache.hadoop.fs.Path(table_dir(root, name) + "/_SUCCESS")):
        return True
    # partitioned writes with dynamic overwrite leave no marker at the root;
    # a partition folder exists only once its files were committed
    return any(st.isDirectory() and "=" in st.getPath().getName() for st in fs.listStatus(jpath))


def read_table(spark: SparkSession, root: str, name: str, like: DataFrame | None = None) -> DataFrame:
    """Read table ``name``; with ``like``, in ``like``'s column order and types."""
    if like is None:
        return spark.read.parquet(table_dir(root, name))
    stored = spark.read.schema(like.schema).parquet(table_dir(root, name))
    return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in like.schema.fields])
