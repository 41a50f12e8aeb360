"""Game log delivered as a raw CSV export.

Exports have a byte-order mark, CRLF line ends, header names with spaces
where the table has ``_``, quoted fields, empty fields for nulls, ISO dates
and timestamps with microseconds.  The reader fixes the header names, checks
them against the table's columns, and reads with an explicit schema in
fail-fast mode, so a row that does not parse stops the job instead of
turning into nulls.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.sources.tables import GAME_LOG, conform

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


class HeaderMismatchError(ValueError):
    """The export's header does not name the expected columns."""


def normalize_header(names: list[str]) -> list[str]:
    """Drop a byte-order mark, trim line-end characters, spaces become ``_`` (case kept)."""
    out = []
    for i, n in enumerate(names):
        if i == 0:
            n = n.lstrip("﻿")
        out.append(n.strip("\r\n").replace(" ", "_"))
    return out


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType = GAME_LOG) -> DataFrame:
    """Read a headed CSV export with ``schema``'s types, in ``schema``'s column order.

    Every value is parsed once before this returns, so that a value which does
    not fit its type stops the job here, whatever columns are used later.
    """
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return spark.createDataFrame([], schema)
    header = normalize_header(next(csv.reader(io.StringIO(first[0][0]))))
    wanted = {f.name: f for f in schema.fields}
    if sorted(header) != sorted(wanted):
        raise HeaderMismatchError(f"header {header} does not match columns {sorted(wanted)}")
    ordered = T.StructType([wanted[n] for n in header])
    df = (spark.read.schema(ordered)
          .option("header", True).option("enforceSchema", True).option("mode", "FAILFAST")
          .option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", "").option("dateFormat", DATE_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
          .csv(path))
    df.agg(F.bit_xor(F.xxhash64(*df.columns))).collect()
    return conform(df, schema)
