"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, keys: list[str], order_by: list[str], name: str, buckets: int = 256) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A group is dealt over ``buckets`` by a hash of ``order_by``; buckets are counted, each starts where
    the previous ones end, and rows are numbered inside their bucket. So no task sorts a whole group,
    however large. The order of the numbers is fixed by the values of ``order_by`` but is not their
    sort order. ``rows`` is read twice: pass a stored table. Group keys must not be null.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order_by), F.lit(buckets)))
    place = [*keys, "_bucket"]
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*place).agg(F.count(F.lit(1)).alias("_rows")) \
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    inside = Window.partitionBy(*place).orderBy(*order_by)
    return dealt.withColumn("_place", F.row_number().over(inside) - 1).join(starts, place) \
        .withColumn(name, (F.col("_start") + F.col("_place")).cast("long")).drop("_bucket", "_place", "_start")
