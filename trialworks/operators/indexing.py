"""Gap-free row numbers without a single-partition window over the data.

``row_number()`` over an un-partitioned window moves every row into one task. Instead,
rows are cut into deterministic buckets: the leading order keys plus the integer
sequence key divided by a bucket size. Inside a bucket a window numbers the rows (a
bucket holds at most ``bucket_size`` rows, so even a file holding a third of all lines
is spread over many tasks), and the offset of each bucket is a running sum over one
count per bucket, a table ``bucket_size`` times smaller than the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SIZE = 1 << 20


def with_row_index(
    df: DataFrame,
    keys: list[str],
    seq: str,
    name: str = "row_index",
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Adds ``name``: the 0-based position of each row in ``(*keys, seq)`` order, exactly 0..n-1.

    ``seq`` is an integer column; ``(*keys, seq)`` must identify rows uniquely.
    """
    bucket = [*keys, "__bucket"]
    bucketed = df.withColumn("__bucket", F.floor(F.col(seq) / F.lit(bucket_size)))
    sizes = bucketed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(c).alias(f"__o_{c}") for c in bucket],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
    )
    local = F.row_number().over(Window.partitionBy(*bucket).orderBy(seq)) - 1
    numbered = bucketed.withColumn("__local", local)
    cond = None
    for c in bucket:
        part = numbered[c] == offsets[f"__o_{c}"]
        cond = part if cond is None else cond & part
    joined = numbered.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("__off") + F.col("__local")).cast("bigint").alias(name))
