"""Account features as they stood at a series of past instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.timeparse import whole_days_between
from creditlens.operators.rolling import exact_amount


def account_history(
    features: DataFrame,
    instants: Column,
    account: str = "AccountId",
    time: str = "event_time",
    amount: str = "Amount",
    exact_momentum: str = "_momentum_exact",
    velocity: str = "txn_velocity_30d",
    partitions: int | None = None,
) -> DataFrame:
    """One row per account and instant: the account's features over its rows before that instant.

    ``instants`` is a sorted array of timestamps. A transaction's trailing
    window holds only earlier rows, so it is computed once and serves every
    instant. Rows are first summed per account and period between instants;
    only these sums are carried forward to later instants, so the work does
    not grow with transactions times instants. An account appears from the
    first instant after its first row. ``partitions`` is the number of tasks that
    accounts are dealt to (by default the session's).
    """
    rows = features.select(
        F.col(account),
        F.col(time).alias("at"),
        exact_amount(amount).alias("amount"),
        F.col(exact_momentum).alias("momentum"),
        F.col(velocity).alias("velocity"),
        F.get(F.filter(instants, lambda t: t > F.col(time)), 0).alias("first_instant"),
    ).where(F.col("first_instant").isNotNull())
    periods = rows.groupBy(account, "first_instant").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.sum("momentum").alias("momentum_sum"),
        F.count("momentum").alias("momentum_n"),
        F.max("velocity").alias("velocity"),
        F.max("at").alias("last"),
    )
    # Dealt by account before they multiply: an account's instants are then summed where they are.
    periods = periods.repartition(*([partitions] if partitions else []), account)
    carried = periods.withColumn("as_of", F.explode(F.filter(instants, lambda t: t >= F.col("first_instant"))))
    totals = carried.groupBy("as_of", account).agg(
        F.sum("n").alias("txn_count"),
        *[F.sum(c).alias(c) for c in ("amount_sum", "amount_n", "momentum_sum", "momentum_n")],
        F.max("velocity").cast("double").alias("max_velocity"),
        F.max("last").alias("last"),
    )

    def mean(total: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))

    return totals.select(
        "as_of",
        account,
        "txn_count",
        mean("amount_sum", "amount_n").alias("amount_mean"),
        mean("momentum_sum", "momentum_n").alias("avg_momentum"),
        "max_velocity",
        whole_days_between(F.col("as_of"), F.col("last")).alias("recency_days"),
    )
