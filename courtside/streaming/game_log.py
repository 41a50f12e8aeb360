"""Game-log stream: keep the current log (latest recording per entry) maintained.

Files of log rows arrive in a folder in recording order.  Each micro-batch
is merged into the maintained table (``courtside.sources.changes``):
per ``entry_id`` the latest ``recorded_at`` wins, so late rows (no
watermark: rows a year late still count) and corrections apply.  A batch
writes only the rows that win; replaying it after a restart writes them again.  The
stream's checkpoint folder records which files were processed, so a
restarted job resumes where it stopped, with no row lost or counted twice.

Derived views are versioned alongside it in the same micro-batch:
``derived`` ones are recomputed from the current log (for example the live
bracket fill, which reads bracket rows only), ``incremental`` ones are updated
from the batch's change alone: ``fn(previous, added, removed)`` gets the
previous derived table, the rows that won and the stored rows they replaced
(for example weekly activity, see
:func:`courtside.plans.progress.apply_weekly_delta`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtside.sources.changes import compact, current_rows, is_outweighed, upsert_latest, without_replaced
from courtside.sources.snapshots import current, read_version, write_version
from courtside.sources.tables import GAME_LOG

Derived = dict[str, Callable[[DataFrame], DataFrame]]
#: Key of a log entry, and what orders its recordings.
LATEST = ["entry_id"], ["recorded_at"]
#: Batches after which a new base is worth its writing; fewer are read as fast as one.
MANY_CHANGES = 20


def run_current_log_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, table: str,
                           derived: Derived | None = None, files_per_batch: int = 1,
                           available_now: bool = True, schema=GAME_LOG, incremental: dict | None = None,
                           after_batch=None):
    """Process every arrived file (``available_now``) or keep running; returns the query.

    ``after_batch(version)`` runs once the batch's tables are committed.
    """
    derived = derived or {}
    incremental = incremental or {}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        added, removed = upsert_latest(batch, table, *LATEST, version=version)
        for name, (fn, out_schema) in incremental.items():
            _, previous = read_version(spark, f"{table}__{name}", out_schema, below=version)
            write_version(fn(previous, added, removed), f"{table}__{name}", version)
        if is_outweighed(spark, table, MANY_CHANGES):
            compact(spark, table, schema, without_replaced(*LATEST))
        for name, fn in derived.items():
            write_version(fn(current_table(spark, table)), f"{table}__{name}", batch_id + 1)
        if after_batch is not None:
            after_batch(batch_id + 1)

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def current_table(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, GAME_LOG, *LATEST)


def derived_table(spark: SparkSession, table: str, name: str, schema=None) -> DataFrame:
    return current(spark, f"{table}__{name}", schema)
