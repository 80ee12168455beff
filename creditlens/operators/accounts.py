"""Per-account and per-customer summaries of transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.timeparse import parse_instant, whole_days_between
from creditlens.operators.rolling import exact_amount


def _exact_mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


def summarize_accounts(
    features: DataFrame,
    as_of: Column,
    account: str = "AccountId",
    time: str = "event_time",
    amount: str = "Amount",
    exact_momentum: str = "_momentum_exact",
    velocity: str = "txn_velocity_30d",
) -> DataFrame:
    """One row per account: txn_count, amount_sum, amount_mean, avg_momentum, max_velocity, recency_days.

    ``features`` is the output of ``trailing_window_features`` with its exact
    momentum column. A plain ``groupBy`` aggregate: Spark pre-aggregates on the
    map side, so a very active account still reaches the reducer as one partial
    row per map task.
    """
    agg = features.groupBy(account).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(exact_amount(amount)).alias("_amt_sum"),
        F.count(exact_amount(amount)).alias("_amt_n"),
        F.sum(exact_momentum).alias("_mom_sum"),
        F.count(exact_momentum).alias("_mom_n"),
        F.max(velocity).alias("_max_velocity"),
        F.max(time).alias("_last"),
    )
    amount_sum = F.coalesce(F.col("_amt_sum").cast("double"), F.lit(0.0))
    return agg.select(
        F.col(account),
        F.col("txn_count"),
        amount_sum.alias("amount_sum"),
        _exact_mean(amount_sum, F.col("_amt_n")).alias("amount_mean"),
        _exact_mean(F.col("_mom_sum").cast("double"), F.col("_mom_n")).alias("avg_momentum"),
        F.col("_max_velocity").cast("double").alias("max_velocity"),
        whole_days_between(as_of, F.col("_last")).alias("recency_days"),
    )


def raw_activity_summary(raw: DataFrame, key: str, as_of: Column) -> DataFrame:
    """Summary of the raw log per ``key`` (repeated rows count each time).

    Amount/Value totals and means, sample deviation of Amount, row count, any
    fraud, the latest readable time and whole days from it to ``as_of``.
    """
    rows = raw.where(F.col(key).isNotNull()).withColumn(
        "_time", parse_instant(F.col("TransactionStartTime"))
    )
    agg = rows.groupBy(key).agg(
        F.sum(exact_amount("Amount")).alias("_a_sum"),
        F.count(exact_amount("Amount")).alias("_a_n"),
        F.stddev_samp("Amount").alias("Amount_std"),
        F.sum(exact_amount("Value")).alias("_v_sum"),
        F.count(exact_amount("Value")).alias("_v_n"),
        F.count(F.lit(1)).alias("TransactionId_count"),
        F.max("FraudResult").alias("FraudResult_max"),
        F.max("_time").alias("last_txn"),
    )
    a_sum = F.coalesce(F.col("_a_sum").cast("double"), F.lit(0.0))
    v_sum = F.coalesce(F.col("_v_sum").cast("double"), F.lit(0.0))
    return agg.select(
        F.col(key),
        a_sum.alias("Amount_sum"),
        _exact_mean(a_sum, F.col("_a_n")).alias("Amount_mean"),
        F.col("Amount_std"),
        v_sum.alias("Value_sum"),
        _exact_mean(v_sum, F.col("_v_n")).alias("Value_mean"),
        F.col("TransactionId_count"),
        F.col("FraudResult_max"),
        F.col("last_txn"),
        whole_days_between(as_of, F.col("last_txn")).alias("recency_days"),
    )
