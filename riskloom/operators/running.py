"""Running totals over values, without a window that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(counts: DataFrame, by: Sequence[str], value: str, columns: Sequence[str], width: float) -> DataFrame:
    """Add ``upto_<c>``: the sum of ``c`` over the group's rows whose ``value`` is at most the row's own.

    Values fall into buckets of ``width``. Sums per bucket give what lies below a bucket, and a second
    window runs inside one bucket only, so a group of any size is spread over many tasks.
    """
    placed = counts.withColumn("_bucket", F.floor(F.col(value) / F.lit(float(width))))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*by, "_bucket").orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    below = placed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns]).select(
        *by, "_bucket", *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_below_{c}") for c in columns]
    )
    own = placed.select("*", *[F.sum(c).over(inside).alias(f"_own_{c}") for c in columns])
    totals = [(F.col(f"_own_{c}") + F.col(f"_below_{c}")).alias(f"upto_{c}") for c in columns]
    return own.join(below, [*by, "_bucket"]).select(*counts.columns, *totals)
