"""Running totals over a long ordered sequence without sending it to one task.

A window ``partitionBy(key).orderBy(...)`` puts a whole key in one task; one
account holding a third of the log would then be one task. Here the sequence is
cut into ordered buckets: each bucket's running totals are computed by its own
task, and the totals of all earlier buckets (a table of one row per bucket, so
small) are added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    values: dict[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add ``cum_<name>`` for every entry of ``values``: its sum over the rows of the same ``keys``
    that come at or before the row (``inclusive``) or strictly before it.

    ``bucket`` must be non-decreasing in ``order`` within a key; any such
    bucketing gives the same result and only changes how the work is spread.
    Null values count as 0.
    """
    keys = list(keys)
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", F.coalesce(value, F.lit(0)))

    totals = staged.groupBy(*keys, b).agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values]
    )
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        b,
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values],
    )

    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    running = staged
    for n in values:
        running = running.withColumn(f"_r_{n}", F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0)))

    joined = running.join(offsets, on=[*keys, b], how="inner")
    for n in values:
        joined = joined.withColumn(f"cum_{n}", F.col(f"_o_{n}") + F.col(f"_r_{n}"))
    drop = [b] + [f"_{p}_{n}" for n in values for p in ("v", "r", "o")]
    return joined.drop(*drop)
