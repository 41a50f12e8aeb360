"""Fetching ratings pages: an expected-page manifest and a pluggable fetcher.

The manifest lists one URL per publisher, division and season.  Fetching
runs on executors with ``mapInPandas``, a partition of URLs at a time, so
many pages download in parallel and the Spark driver never holds page bodies.
Two fetchers are provided: :func:`http_fetcher` (live HTTP) and an archive
lookup, :func:`fetch_from_archive`, which resolves the manifest against
previously saved fetches with a join.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Address patterns of the two publishers' pages.
URL_TEMPLATES = {
    "A": "https://ratings-a.example/index.php?y=%d&div=%s",
    "B": "https://ratings-b.example/board/%d/team?div=%s",
}

PAGE_COLUMNS = ["page_id", "source", "division", "season", "url", "fetched_at", "http_status", "html"]


def page_manifest(divisions: DataFrame, first: int, last) -> DataFrame:
    """(source, division, season, url) for every division and season in range."""
    end = F.lit(last) if isinstance(last, int) else last
    m = divisions.select("division", F.explode(F.sequence(F.lit(first), end)).alias("season"))
    m = m.select(F.explode(F.array(*[F.lit(s) for s in URL_TEMPLATES])).alias("source"), "division", "season")
    url = F.when(F.col("source") == "A", F.format_string(URL_TEMPLATES["A"], "season", "division")) \
        .otherwise(F.format_string(URL_TEMPLATES["B"], "season", "division"))
    return m.withColumn("url", url)


def http_fetcher(timeout: float = 30.0):
    """A fetch function ``url -> (status, body)`` using the standard library."""
    def fetch(url: str):
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(url, timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, None
        except Exception:
            return None, None
    return fetch


def fetch_pages(manifest: DataFrame, fetch) -> DataFrame:
    """Fetch every manifest URL on executors; one raw page row per URL."""
    def run(batches):
        for pdf in batches:
            out = pdf.copy()
            got = [fetch(u) for u in pdf["url"]]
            out["http_status"] = pd.array([g[0] for g in got], dtype="Int32")
            out["html"] = [g[1] for g in got]
            out["fetched_at"] = pd.Timestamp.now(tz="UTC").tz_localize(None)
            yield out
    schema = ("source string, division string, season int, url string, http_status int, html string, "
              "fetched_at timestamp")
    got = manifest.select("source", "division", "season", "url").mapInPandas(run, schema)
    return got.withColumn("page_id", F.xxhash64("url", "fetched_at")).select(*PAGE_COLUMNS)


def fetch_from_archive(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """Resolve each manifest URL against saved fetches: every saved fetch of it.

    URLs never saved come back as one row with null status and body.
    """
    saved = archive.select(*PAGE_COLUMNS)
    hit = manifest.join(saved.drop("source", "division", "season"), "url", "left")
    return hit.select(*PAGE_COLUMNS)


def read_saved_pages(spark, pattern: str, source: str, division_regex: str = r"div=([A-Za-z0-9]+)",
                     season_regex: str = r"(\d{4})") -> DataFrame:
    """Saved page files (one file per fetch) as raw page rows.

    Reads with the ``binaryFile`` source, decodes bytes as UTF-8 (invalid
    bytes replaced, never failing the job) and takes season and division from
    the file path.  The fetch time is the file's modification time.
    """
    raw = spark.read.format("binaryFile").load(pattern)
    html = F.expr("make_valid_utf8(cast(content AS STRING))")
    path = F.col("path")
    return raw.select(
        F.xxhash64(path, F.col("modificationTime")).alias("page_id"), F.lit(source).alias("source"),
        F.regexp_extract(path, division_regex, 1).alias("division"),
        F.regexp_extract(path, season_regex, 1).cast("int").alias("season"),
        path.alias("url"), F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"), html.alias("html"))
