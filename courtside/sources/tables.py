"""Fixed schemas of the input tables and a loader that applies them.

Every job reads its inputs through :func:`load` so that column types are
declared once, never inferred, and timestamps are session-zone ``timestamp``
values whatever the writer of the Parquet files used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GAME_LOG = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("team", T.StringType()),
    T.StructField("opponent", T.StringType()),
    T.StructField("wins", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("opponent_seed", T.IntegerType()),
    T.StructField("rpi", T.IntegerType()),
    T.StructField("opponent_rpi", T.IntegerType()),
    T.StructField("team_score", T.IntegerType()),
    T.StructField("opponent_score", T.IntegerType()),
    T.StructField("round_name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

RATING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

NAME_ALIASES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

ENTRANTS = T.StructType([
    T.StructField("division", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("rpi", T.IntegerType()),
])

BRACKET_MATCHUPS = T.StructType([
    T.StructField("matchup_id", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("opponent", T.StringType()),
    T.StructField("round_name", T.StringType()),
    T.StructField("location_city", T.StringType()),
    T.StructField("location_state", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("division", T.StringType()),
])

SCHEMAS = {
    "game_log": GAME_LOG,
    "rating_pages": RATING_PAGES,
    "name_aliases": NAME_ALIASES,
    "entrants": ENTRANTS,
    "bracket_matchups": BRACKET_MATCHUPS,
}


class MissingInputError(RuntimeError):
    """An input table a job needs does not exist."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its fixed schema.

    The Parquet scan keeps column pruning and filter push-down: the cast
    projection sits above the scan and Catalyst pushes later filters below it
    where the cast is a no-op.
    """
    schema = SCHEMAS[name]
    path = table_path(base_dir, name)
    try:
        raw = spark.read.parquet(path)
    except Exception as exc:  # AnalysisException when the path is absent
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"input table {name!r} not found at {path}") from exc
        raise
    return conform(raw, schema)
