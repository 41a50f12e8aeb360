"""Forms of team names that spellings of one name share.

The normal form drops accents, case and extra white space; the loose form only
case and spaces at the end, as many databases compare text.  Spark has no
Unicode normaliser and no full case folding, so these are pandas UDFs; jobs apply
them to distinct names only, so they run once per spelling.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = re.compile(r"\s+")


def normal_form(name: str | None) -> str | None:
    if name is None:
        return None
    s = unicodedata.normalize("NFKD", name)
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    s = s.casefold().strip()
    return _WS.sub(" ", s)


@F.pandas_udf(T.StringType())
def normal_form_udf(names: pd.Series) -> pd.Series:
    return names.map(normal_form)


@F.pandas_udf(T.StringType())
def folded_udf(names: pd.Series) -> pd.Series:
    """Full Unicode case folding; nulls stay."""
    return names.map(str.casefold, na_action="ignore")


def with_name_form(df: DataFrame, name: str, form: str, udf=normal_form_udf) -> DataFrame:
    """Add ``form``, computed once per distinct value of ``name``."""
    forms = df.select(F.col(name).alias("_spelling")).where("_spelling is not null").distinct().withColumn(form, udf("_spelling"))
    return df.join(forms, F.col(name) == F.col("_spelling"), "left").drop("_spelling")


def with_match_key(df: DataFrame, name: str, key: str, ignore_case: bool) -> DataFrame:
    """Add ``key``, by which names match: the name itself, or its loose form."""
    if not ignore_case:
        return df.withColumn(key, F.col(name))
    return with_name_form(df, name, key, lambda c: folded_udf(F.rtrim(c)))
