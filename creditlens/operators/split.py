"""Exact stratified train/test split and balanced class weights.

The split is repeatable under a seed whatever the partitioning: every row's
place in its class is fixed by ``md5('<seed>:<key>')``. Ranks are computed
within hash-prefix buckets plus the counts of earlier buckets, so no class is
ever sorted by a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.prefix import bucketed_running_sums


def holdout_quotas(class_counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Test rows per class: ceil(fraction n) in all, each class floor or ceil of its share.

    Leftover rows go to the classes with the largest remainders, ties to the
    smaller label. A class with a single member is an error.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    lonely = [c for c, k in class_counts.items() if k == 1]
    if lonely:
        raise ValueError(f"class {lonely[0]} has only one member; it cannot be stratified")
    n_test = math.ceil(test_fraction * n - 1e-9)
    exact = {c: n_test * k / n for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quota.values())
    for c in sorted(class_counts, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    seed: int = 42,
    test_fraction: float = 0.2,
    bucket_digits: int = 3,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') to every row of ``df``."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = holdout_quotas(counts, test_fraction)
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    hashed = df.withColumn("_h", h)
    ranked = bucketed_running_sums(
        hashed,
        keys=[label],
        bucket=F.substring(F.col("_h"), 1, bucket_digits),
        order=[F.col("_h"), F.col(key)],
        values={"rank": F.lit(1)},
    )
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    return ranked.withColumn(
        "split", F.when(F.col("cum_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "cum_rank")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, n_rows, weight) with weight = n / (2 n_rows)."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return per.select(label, "n_rows", (total / (F.lit(2.0) * F.col("n_rows"))).alias("weight"))
