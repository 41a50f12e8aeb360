"""Rating pages as arriving fetches: keep the ratings tables current.

Each batch of fetched pages (a micro-batch of a stream, or a batch handed to
:func:`merge_pages`) is parsed as it arrives; pages that cannot be used go to a
quarantine table with the reason.  Per (source, division, season) the page in
use is the latest usable fetch (``fetched_at``, then ``page_id``), so an earlier
fetch that arrives late, or a replayed batch, changes nothing.

All tables are kept by their changes (:mod:`courtside.sources.changes`): a batch
adds the ratings rows of the pages it brings into use, and readers take the rows
of the pages now in use.  The pages in use are written last; a retry writes the
same batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.aliases import apply_aliases
from courtside.operators.pages import ratings_a_rows, ratings_b_rows, usable
from courtside.plans.ratings import RATINGS_A_COLUMNS, RATINGS_B_COLUMNS, prepared_pages, quarantine_malformed_pages
from courtside.plans.training import audit_unmatched_names
from courtside.session import cut_lineage
from courtside.sources.changes import current_rows, last_change, read_changes, rows_of_groups, write_change
from courtside.sources.snapshots import committed_versions, merge_latest, write_version
from courtside.sources.tables import RATING_PAGES

KEY = ["source", "division", "season"]
IN_USE = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("division", T.StringType()),
    T.StructField("season", T.IntegerType()), T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("records", T.LongType()),
])
QUARANTINE = T.StructType([*(RATING_PAGES[c] for c in ("page_id", "source", "division", "season", "fetched_at", "http_status")),
                           T.StructField("reason", T.StringType())])
LATEST = KEY, ["fetched_at", "page_id"]


def _schema(cols: list[str], like: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, like[c]) for c in cols])


_A_TYPES = {"page_id": T.LongType(), "position": T.IntegerType(), "division": T.StringType(),
            "season": T.IntegerType(), "team": T.StringType(), "conf": T.StringType(), "rank": T.IntegerType(),
            "wins": T.IntegerType(), "losses": T.IntegerType()}
_B_TYPES = {"page_id": T.LongType(), "position": T.IntegerType(), "division": T.StringType(),
            "season": T.IntegerType(), "team": T.StringType(), "sched": T.StringType(),
            "sched_rank": T.StringType(), "predictor_rank": T.IntegerType(), "wins": T.IntegerType(),
            "losses": T.IntegerType(), "win_tier1": T.IntegerType(), "loss_tier1": T.IntegerType(),
            "win_tier2": T.IntegerType(), "loss_tier2": T.IntegerType()}
RATINGS_A_SCHEMA = _schema(RATINGS_A_COLUMNS, {c: _A_TYPES.get(c, T.DoubleType()) for c in RATINGS_A_COLUMNS})
RATINGS_B_SCHEMA = _schema(RATINGS_B_COLUMNS, {c: _B_TYPES.get(c, T.DoubleType()) for c in RATINGS_B_COLUMNS})


def tables(root: str) -> dict[str, str]:
    return {"in_use": f"{root}/pages_in_use", "A": f"{root}/ratings_a", "B": f"{root}/ratings_b", "quarantine": f"{root}/quarantine"}


def merge_pages(pages: DataFrame, aliases: DataFrame, root: str, version: int | None = None,
                sources: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """Merge one batch of raw page rows into the maintained tables; returns the pages that came into use.

    With ``version`` exactly that batch is written, else the next one, and none
    if the batch brings nothing new.
    """
    spark = pages.sparkSession
    t = tables(root)
    batch = last_change(spark, t["in_use"]) + 1 if version is None else version
    typed = prepared_pages(pages.where(F.col("source").isin(*sources)))
    known = current_rows(spark, t["quarantine"], QUARANTINE, ["page_id"], ["fetched_at"], batch - 1)
    malformed = cut_lineage(merge_latest(known, quarantine_malformed_pages(typed), ["page_id"], ["fetched_at"]))
    good = usable(typed).withColumn("records", F.size(F.when(F.col("source") == "A", F.transform("a_typed", lambda r: r["position"]))
                                                      .otherwise(F.transform("b_typed", lambda r: r["position"]))).cast("long"))
    before = current_rows(spark, t["in_use"], IN_USE, *LATEST, batch - 1)
    changed = cut_lineage(merge_latest(before, good.select(*IN_USE.names), *LATEST))
    if version is None and changed.isEmpty() and malformed.isEmpty():
        return changed
    write_change(malformed, t["quarantine"], batch)
    for source, rows_of, schema in (("A", ratings_a_rows, RATINGS_A_SCHEMA), ("B", ratings_b_rows, RATINGS_B_SCHEMA)):
        if source in sources:
            rows = rows_of(rows_of_groups(good, changed, "page_id")).withColumn("source", F.lit(source))
            write_change(apply_aliases(rows, "label", aliases).select(*schema.names), t[source], batch)
    return write_change(changed, t["in_use"], batch)


def run_pages_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, aliases: DataFrame, root: str,
                     files_per_batch: int = 1, available_now: bool = True, sources=("A", "B"), after_batch=None):
    """Stream fetched pages from ``source_dir`` into the maintained ratings tables.

    ``after_batch(version)`` runs once a batch's tables are committed, for
    views that combine them with other maintained tables.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_pages(batch, aliases, root, version=batch_id + 1, sources=sources)
        if after_batch is not None:
            after_batch(batch_id + 1)

    stream = spark.readStream.schema(RATING_PAGES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def current_tables(spark: SparkSession, root: str, until: int | None = None) -> dict[str, DataFrame]:
    """The maintained tables now, or as they stood after batch ``until``."""
    t = tables(root)
    in_use = current_rows(spark, t["in_use"], IN_USE, *LATEST, until)
    return {"in_use": in_use, "quarantine": current_rows(spark, t["quarantine"], QUARANTINE, ["page_id"], ["fetched_at"], until),
            "A": rows_of_groups(read_changes(spark, t["A"], RATINGS_A_SCHEMA, until), in_use, "page_id"),
            "B": rows_of_groups(read_changes(spark, t["B"], RATINGS_B_SCHEMA, until), in_use, "page_id")}


def refresh_unmatched_names(spark: SparkSession, bracket_rows: DataFrame, ratings_root: str, out_table: str) -> None:
    """Write the next version of the unrated-names list from the current tables.

    Reads only current bracket rows and the ratings tables, all small next
    to the log, so it can run after every batch of either stream.
    """
    t = current_tables(spark, ratings_root)
    nxt = (committed_versions(spark, out_table) or [0])[-1] + 1
    write_version(audit_unmatched_names(bracket_rows, t["A"], t["B"]), out_table, nxt)
