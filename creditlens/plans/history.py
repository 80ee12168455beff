"""How the risk of every account developed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.timeparse import utc_instant
from creditlens.operators.forest import score_forests
from creditlens.operators.history import account_history
from creditlens.operators.what_if import with_change_shares
from creditlens.plans.features import AS_OF, transaction_feature_rows
from creditlens.plans.models import load_champion
from creditlens.schemas import MODEL_FEATURES
from creditlens.session import job
from creditlens.sources.tables import log_partitions, read_transactions

FIRST_AS_OF = "2023-08-01T00:00:00Z"


@job
def risk_history(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_AS_OF,
    last: str = AS_OF,
    threshold: float = 0.5,
    model_dir: str | None = None,
) -> DataFrame:
    """Features, champion score and decision of every account at each month's start from ``first`` to ``last``.

    Accounts that lack a model feature at an instant have a null score and
    decision there.
    """
    champion = load_champion(spark, model_dir or data_dir)
    months = F.sequence(utc_instant(first), utc_instant(last), F.expr("interval 1 month"))
    partitions = log_partitions(read_transactions(spark, data_dir))
    history = account_history(transaction_feature_rows(spark, data_dir, exact=True, partitions=partitions), months, partitions=partitions)
    # A missing feature reaches the forest as NaN; its score is masked, which saves a join of scores to rows.
    carried = [c for c in history.columns if c not in ("as_of", "AccountId")]
    scored = score_forests(history, {champion.version: champion}, ["as_of", "AccountId"], MODEL_FEATURES, carry=carried)
    known = F.expr(" and ".join(f"{c} is not null" for c in MODEL_FEATURES))
    probability = F.when(known, F.col("probability"))
    return scored.select(*history.columns, probability.alias("probability"), (probability >= threshold).cast("int").alias("is_high_risk"))


@job
def explain_risk_rises(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every rise of an account's monthly risk, and in words the behaviour that caused most of it.

    A rise is split among the model's features by letting them take their later
    values in every possible order. ``share`` is the part of ``top_feature``.
    """
    champion = load_champion(spark, model_dir or data_dir)
    history = risk_history(spark, data_dir, model_dir=model_dir).select("AccountId", "as_of", "probability", *MODEL_FEATURES)
    earlier = Window.partitionBy("AccountId").orderBy("as_of")  # one row a month
    before = {f"before_{c}": F.lag(c).over(earlier) for c in ("probability", *MODEL_FEATURES)}
    rises = history.withColumns(before).where(F.col("probability") - F.col("before_probability") > 1e-9)
    shared = with_change_shares(rises, champion, MODEL_FEATURES)
    parts = [
        F.struct(
            F.round(f"share_{f}", 9).alias("rank"), F.lit(-i).alias("order"), F.lit(f).alias("feature"),
            F.col(f"share_{f}").alias("share"), F.col(f"before_{f}").cast("double").alias("value_before"), F.col(f).cast("double").alias("value"),
        )
        for i, f in enumerate(champion.features)
    ]
    top = shared.withColumn("top", F.array_max(F.array(*parts)))
    value, old = F.col("top.value"), F.col("top.value_before")
    percent = F.round(F.round(F.try_divide(100 * F.abs(value - old), F.abs(old)), 6)).cast("decimal(38,0)")
    amount = F.when(old == 0, F.lit("")).otherwise(F.concat(percent.cast("string"), F.lit("% ")))
    movement = F.when(value < old, "drop").otherwise("spike")
    return top.select(
        "AccountId",
        "as_of",
        F.col("before_probability").alias("probability_before"),
        "probability",
        F.col("top.feature").alias("top_feature"),
        "top.share",
        old.alias("value_before"),
        value.alias("value"),
        F.concat(F.lit("Risk increased due to "), amount, movement, F.lit(" in "), F.col("top.feature")).alias("reason"),
    )
