"""Tables kept by their changes, so that a batch writes what it changes and no more.

``<table>/changes/v=<n>`` holds the rows that batch n brought, and
``<table>/base/v=<n>`` everything up to batch n in one piece.  A reader takes the
newest base and the changes after it.  A batch that is repeated after a failure
overwrites its own folder; folders without a committed write are never read.
Nothing is deleted, so the table can be read as it stood after any batch, also
after :func:`compact` has written a new base.

:func:`upsert_latest` also notes, under ``<table>/replaced``, the key and order of
the stored rows that a batch replaces.  They are few next to the table, so neither
a merge nor a reader has to move whole rows to find the latest of each key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce as fold

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.session import cut_lineage
from courtside.sources.snapshots import committed_versions, filesystem, latest_by_key, snapshot_path

#: Keys that are copied to every executor, some 100 bytes each, so that the rows they are compared with stay where they are.
FEW_KEYS = 1_000_000


def last_change(spark: SparkSession, table: str) -> int:
    """Number of the newest committed batch, 0 without any."""
    return max([0, *committed_versions(spark, f"{table}/changes")])


def read_changes(spark: SparkSession, table: str, schema: StructType, until: int | None = None) -> DataFrame:
    """All stored rows of the table up to batch ``until`` (default: the newest), replaced ones included."""
    def there(folder: str) -> list[int]:
        return [v for v in committed_versions(spark, f"{table}/{folder}") if until is None or v <= until]

    base = there("base")[-1:]
    paths = [snapshot_path(f"{table}/base", v) for v in base]
    paths += [snapshot_path(f"{table}/changes", v) for v in there("changes") if not base or v > base[0]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_change(rows: DataFrame, table: str, version: int) -> DataFrame:
    """Store the rows of batch ``version`` and read them back."""
    path = snapshot_path(f"{table}/changes", version)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compact(spark: SparkSession, table: str, schema: StructType, reduce: Callable[[DataFrame], DataFrame], version: int | None = None) -> None:
    """Write the table as it stands after batch ``version`` (default: the newest) as a new base; ``reduce`` leaves out replaced rows."""
    version = last_change(spark, table) if version is None else version
    if version and version not in committed_versions(spark, f"{table}/base"):
        reduce(read_changes(spark, table, schema, version)).write.mode("overwrite").parquet(snapshot_path(f"{table}/base", version))


def is_outweighed(spark: SparkSession, table: str, after: int = 1) -> bool:
    """Whether the changes since the base, ``after`` or more, hold more bytes than the base, the time to compact.

    Compacting only then, all bases together stay in proportion to the table.
    """
    def size(folder: str, versions: list[int]) -> int:
        fs, jvm = filesystem(spark, table)
        return sum(fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(snapshot_path(f"{table}/{folder}", v))).getLength() for v in versions)

    base = committed_versions(spark, f"{table}/base")[-1:]
    since = [v for v in committed_versions(spark, f"{table}/changes") if not base or v > base[0]]
    return len(since) >= after and size("changes", since) > size("base", base)


def compared(keys: DataFrame) -> DataFrame:
    """Stored keys made ready for :func:`matching`: their columns get a leading ``_``, and few keys are sent to every executor."""
    renamed = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns])
    return F.broadcast(renamed) if keys.count() <= FEW_KEYS else renamed


def matching(rows: DataFrame, keys: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join ``rows`` with :func:`compared` keys on ``columns``, nulls being equal."""
    return rows.join(keys, fold(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]), how)


def current_rows(spark: SparkSession, table: str, schema: StructType, key: list[str], order: list[str], until: int | None = None) -> DataFrame:
    """Per ``key`` the row with the greatest ``order``."""
    rows = read_changes(spark, table, schema, until)
    newest = last_change(spark, table) if until is None else until
    base = [v for v in committed_versions(spark, f"{table}/base") if v <= newest][-1:]
    since = {v for v in committed_versions(spark, f"{table}/changes") if v <= newest and (not base or v > base[0])}
    if since - set(committed_versions(spark, f"{table}/replaced/changes")):
        return latest_by_key(rows, key, order)
    replaced = read_changes(spark, f"{table}/replaced", rows.select(*key, *order).schema, newest)
    return matching(rows, compared(replaced), [*key, *order], "left_anti")


def upsert_latest(incoming: DataFrame, table: str, key: list[str], order: list[str], version: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge ``incoming`` into the table: per key, the latest ``order`` wins.  Returns (added, replaced) rows.

    Only rows that win are written.  With ``version`` (a stream's batch number)
    exactly that batch is written, again after a restart; without it the next
    one, and none if no row wins, so a replay leaves the table as it was.

    Keys and orders alone tell which keys are contested: several incoming rows have
    them, or a stored one.  All other rows are added as they are.
    """
    spark, schema = incoming.sparkSession, incoming.schema
    batch = last_change(spark, table) + 1 if version is None else version
    stored = read_changes(spark, table, schema, batch - 1)
    both = incoming.select(*key, F.lit(1).alias("_new"), *[F.lit(None).cast(schema[c].dataType).alias(c) for c in order]).unionAll(
        stored.select(*key, F.lit(0), *order))
    # the greatest of a plain column is found by hashing, that of a struct by sorting all keys
    newest = F.max(F.struct(*order)) if len(order) > 1 else F.struct(F.max(order[0]).alias(order[0]))
    counted = both.groupBy(*key).agg(F.sum("_new").alias("_new"), F.count("*").alias("_all"), newest.alias("stored"))
    contested = compared(cut_lineage(counted.where((F.col("_new") > 0) & (F.col("_all") > 1))
                                     .select(*key, F.when(F.col("_all") > F.col("_new"), F.col("stored")).alias("stored"))))
    latest = latest_by_key(matching(incoming, contested, key, "left_semi"), key, order)
    won = cut_lineage(matching(latest, contested, key, "inner").where(F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored")))
                      .select(*schema.names, "_stored"))
    added = matching(incoming, contested, key, "left_anti").unionByName(won.select(*schema.names))
    replaced = won.where(F.col("_stored").isNotNull()).select(*key, *[F.col(f"_stored.{c}").alias(c) for c in order])
    if version is not None or not added.isEmpty():
        # readers heed what a batch replaces once its change is there
        replaced = write_change(replaced, f"{table}/replaced", batch)
        added = write_change(added, table, batch)
    return added, matching(stored, compared(replaced), [*key, *order], "left_semi")


def without_replaced(key: list[str], order: list[str]) -> Callable[[DataFrame], DataFrame]:
    """The ``reduce`` of :func:`compact` for tables of latest rows."""
    return lambda rows: latest_by_key(rows, key, order)


def rows_of_groups(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is among the ``chosen`` ones."""
    return rows.join(chosen.select(F.col(key)), key, "left_semi").select(*rows.columns)
