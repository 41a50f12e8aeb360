"""Session helpers: storage locations that work on a cluster.

Stored tables and checkpoints go under shared storage named by the session
(``spark.checkpoint.dir`` or ``spark.sql.warehouse.dir``), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared folder for intermediate tables.

    ``spark.checkpoint.dir``, or else a folder under ``courtside.store.dir``.
    With neither set there is no folder that every executor is known to see,
    and the job stops here rather than write to a local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        store = spark.conf.get("courtside.store.dir", None)
        if not store:
            raise ValueError("set spark.checkpoint.dir (when the session is built) or courtside.store.dir to a folder "
                             "that the Spark driver and all executors share")
        root = store.rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def store_root(spark: SparkSession, inputs_dir: str | None = None) -> str:
    """Folder holding the stored tables built from one input folder.

    ``courtside.store.dir`` overrides the default, which is the warehouse
    folder; a short digest of the input folder keeps tables built from
    different inputs apart.
    """
    root = spark.conf.get("courtside.store.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    root = root.rstrip("/")
    if inputs_dir:
        digest = hashlib.sha1(inputs_dir.rstrip("/").encode()).hexdigest()[:10]
        root = f"{root}/courtside_{digest}"
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs run in this block hand rows to Python in Arrow batches of about ``size`` bytes.

    Spark's own limits allow 64 MB or 10,000 rows, which long texts fill.  Such a
    batch is held by the executor's JVM and by the Python worker, once for each running task.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    Used between the rounds of iterative jobs and before reuse, so later
    steps neither replan nor recompute earlier ones.  Unlike
    ``DataFrame.checkpoint`` (which computes the plan once to count and again
    to save unless it was persisted) this is a single job, and the files live
    on shared storage, so the data survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "cut")
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
