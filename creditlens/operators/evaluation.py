"""ROC AUC as a distributed rank statistic.

AUC is the chance that a random positive scores above a random negative, ties
counting half. Scores are first reduced to (score, positives, negatives);
negatives below each score come from bucketed running sums over the score
order, so no group is sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.prefix import bucketed_running_sums


def roc_auc(
    scored: DataFrame,
    score: str,
    label: str,
    groups: Sequence[str] = (),
    buckets: int = 1024,
    places: int | None = 12,
) -> DataFrame:
    """One row per group: n_rows, n_positive and auc (null when a class is absent).

    Scores are compared after rounding to ``places`` decimals, so scores that
    are equal but for floating-point summation order still tie. They are
    bucketed as probabilities in [0, 1]; scores outside that range are still
    ranked exactly, only less evenly spread.
    """
    groups = list(groups)
    if places is not None:
        scored = scored.withColumn(score, F.round(F.col(score), places))
    per_score = scored.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    bucket = F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor(F.col(score) * buckets)))
    below = bucketed_running_sums(
        per_score, keys=groups, bucket=bucket, order=[F.col(score)], values={"neg": F.col("neg")}, inclusive=False
    )
    totals = below.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("cum_neg") + F.lit(0.5) * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("_n_negative"),
    )
    auc = F.when(
        (F.col("n_positive") > 0) & (F.col("_n_negative") > 0),
        F.col("_num") / (F.col("n_positive").cast("double") * F.col("_n_negative")),
    )
    return totals.select(
        *groups,
        (F.col("n_positive") + F.col("_n_negative")).cast("bigint").alias("n_rows"),
        F.col("n_positive").cast("bigint").alias("n_positive"),
        auc.alias("auc"),
    )
