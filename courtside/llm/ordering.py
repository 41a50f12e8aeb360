"""Running totals over a whole table in one order, without sending it to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import cut_lineage


def totals_before(rows: DataFrame, part: str, order: list[Column], value: Column, name: str, sizes: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come earlier.

    ``part`` numbers consecutive stretches of the order; each stretch is summed
    on its own and shifted by the sum of the stretches before it (one row each).
    ``sizes`` are the same rows from a cheaper source, to sum up stretches from.
    """
    rows = rows.withColumn("_value", value)
    shift = ((rows if sizes is None else sizes.withColumn("_value", value)).groupBy(part).agg(F.sum("_value").alias("_shift"))
             .withColumn("_shift", F.sum("_shift").over(Window.orderBy(part)) - F.col("_shift")))
    earlier = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(shift, part)
            .withColumn(name, (F.coalesce(F.sum("_value").over(earlier), F.lit(0)) + F.col("_shift")).cast("long"))
            .drop("_value", "_shift"))


def with_rank(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the row's position from 0 in the given order.  Meant for narrow rows, which are written once."""
    spread = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    return totals_before(cut_lineage(spread), "_part", order, F.lit(1), name).drop("_part")
