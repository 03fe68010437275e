"""Running totals over tables of any size, in two levels.

A window without a splitting key would pull the whole table (or a hot key's third of it)
into one task. Here rows are first dealt into a fixed number of buckets; totals run inside
each bucket, and one small table of bucket totals (``BUCKETS`` rows per key at most)
carries them from bucket to bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def shuffled_bucket(*cols: str) -> Column:
    """A bucket that depends on nothing but the values of ``cols``: a fixed random order."""
    return F.pmod(F.xxhash64(*cols), F.lit(BUCKETS))


def with_running_total(
    df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: Column, name: str
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same ``keys`` that come before.

    Rows are ordered by ``bucket``, then by ``order``, which must tell rows of a bucket apart.
    ``df`` is read twice and must return the same rows each time; keys hold no nulls.
    """
    rows = df.withColumn("__bucket", bucket).withColumn("__value", value)
    totals = rows.groupBy(*keys, "__bucket").agg(F.sum("__value").alias("__total"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "__bucket", F.coalesce(F.sum("__total").over(earlier_buckets), F.lit(0)).alias("__offset")
    )
    earlier_rows = (
        Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = rows.withColumn("__inside", F.coalesce(F.sum("__value").over(earlier_rows), F.lit(0)))
    return inside.join(offsets, [*keys, "__bucket"]).select(
        *df.columns, (F.col("__inside") + F.col("__offset")).alias(name)
    )
