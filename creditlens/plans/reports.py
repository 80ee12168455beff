"""Reports for choosing thresholds, watching drift and finding predictors of fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.forest import score_forests
from creditlens.operators.prefix import bucketed_running_sums
from creditlens.plans.models import evaluation_rows, load_champion, scorable_accounts
from creditlens.plans.scoring import validated
from creditlens.schemas import MODEL_FEATURES
from creditlens.session import job
from creditlens.sources.tables import read_score_requests, read_transactions

FRAUD_COLUMNS = ["ChannelId", "ProductCategory", "CurrencyCode", "CountryCode", "ProviderId", "PricingStrategy"]


def fraud_by_value(transactions: DataFrame, columns: list[str] = FRAUD_COLUMNS) -> DataFrame:
    """Fraud rate, lift and fraud value of every value of ``columns``, letter case and outer spaces ignored."""
    distinct = transactions.select("TransactionId", "FraudResult", "Value", *columns).dropDuplicates(["TransactionId"])
    codes = distinct.select(
        F.coalesce(F.col("FraudResult") == 1, F.lit(False)).alias("fraud"),
        "Value",
        *[F.lower(F.trim(F.col(c).cast("string"))).alias(c) for c in columns],
    )
    counted = (
        codes.unpivot(["fraud", "Value"], columns, "column", "value_")
        .groupBy("column", F.col("value_").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count_if("fraud").alias("n_fraud"),
            F.coalesce(F.sum(F.when(F.col("fraud"), F.col("Value"))), F.lit(0.0)).alias("fraud_value"),
        )
    )
    every = Window.partitionBy("column")
    overall = F.sum("n_fraud").over(every) / F.sum("n_transactions").over(every)
    rate = F.col("n_fraud") / F.col("n_transactions")
    return counted.select(
        "column", "value", "n_transactions", "n_fraud", rate.alias("fraud_rate"), F.when(overall > 0, rate / overall).alias("lift"), "fraud_value"
    )


@job
def fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of every channel, category, provider and other code against the overall rate."""
    return fraud_by_value(read_transactions(spark, data_dir))


def threshold_table(scored: DataFrame, steps: int = 20) -> DataFrame:
    """Denials, recall, false alarms and precision of (probability, is_high_risk) rows at k / ``steps``."""
    thresholds = [k / steps for k in range(steps + 1)]
    # Each account is counted once, at the highest threshold that still denies it.
    passed = F.size(F.filter(F.array(*[F.lit(t) for t in thresholds]), lambda t: t <= F.col("probability")))
    counted = scored.groupBy(passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_high_risk") == 1).alias("high")
    )
    grid = scored.sparkSession.createDataFrame([(k + 1, t) for k, t in enumerate(thresholds)], "passed int, threshold double")
    levels = grid.join(counted, "passed", "full").fillna(0, ["n", "high"])  # at most one row per threshold
    from_here = Window.orderBy(F.desc("passed"))
    everyone = Window.partitionBy()
    denied, caught = F.sum("n").over(from_here), F.sum("high").over(from_here)
    total, high = F.sum("n").over(everyone), F.sum("high").over(everyone)
    share = lambda a, b: F.when(b > 0, a / b)
    return levels.select(
        "threshold",
        denied.alias("n_denied"),
        (total - denied).alias("n_granted"),
        share(caught, high).alias("recall"),
        share(denied - caught, total - high).alias("false_alarm_rate"),
        share(caught, denied).alias("precision"),
    ).where(F.col("threshold").isNotNull())


@job
def threshold_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """What the champion would deny at each threshold, and how much of that is labelled high risk."""
    champion = load_champion(spark, model_dir or data_dir)
    rows = evaluation_rows(spark, data_dir)
    return threshold_table(score_forests(rows, {champion.version: champion}, ["AccountId"], MODEL_FEATURES, carry=["is_high_risk"]))


def drift_table(requests: DataFrame, accounts: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Per month of ``received_at`` and feature: means, and the largest gap between both distributions.

    Both sides are first counted per distinct value (rounded to 6 decimals);
    running totals over the value order then give both shares at every value.
    """
    month = F.to_date(F.date_trunc("month", "received_at")).alias("month")
    asked = requests.select(month, *features).unpivot(["month"], features, "feature", "x")
    known = accounts.select(*features).unpivot([], features, "feature", "x")
    months = [r["month"] for r in asked.select("month").distinct().collect()]  # one row per month
    counted = asked.groupBy("month", "feature", F.round("x", 6).alias("x")).agg(F.count(F.lit(1)).alias("r"), F.lit(0).cast("bigint").alias("a"))
    base = known.groupBy("feature", F.round("x", 6).alias("x")).agg(F.count(F.lit(1)).alias("a"))
    repeated = base.select(F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>")).alias("month"), "feature", "x", F.lit(0).cast("bigint").alias("r"), "a")
    values = counted.unionByName(repeated).groupBy("month", "feature", "x").agg(F.sum("r").alias("r"), F.sum("a").alias("a"))
    sums = bucketed_running_sums(
        values,
        keys=["month", "feature"],
        bucket=F.floor(F.signum("x") * F.log1p(F.abs("x")) * 64),
        order=[F.col("x")],
        values={"r": F.col("r"), "a": F.col("a")},
        inclusive=True,
    )
    totals = values.groupBy("month", "feature").agg(F.sum("r").alias("n_r"), F.sum("a").alias("n_a"))
    gap = F.abs(F.col("cum_r") / F.col("n_r") - F.when(F.col("n_a") > 0, F.col("cum_a") / F.col("n_a")))
    drift = sums.join(F.broadcast(totals), ["month", "feature"]).groupBy("month", "feature").agg(F.max(gap).alias("drift"))
    means = asked.groupBy("month", "feature").agg(F.count(F.lit(1)).alias("n_requests"), F.avg("x").alias("request_mean"))
    account_means = known.groupBy("feature").agg(F.avg("x").alias("account_mean"))
    return (
        means.join(F.broadcast(account_means), "feature", "left")
        .join(drift, ["month", "feature"])
        .select("month", "feature", "n_requests", "request_mean", "account_mean", "drift")
    )


@job
def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's scoring requests have drifted from the accounts the model is trained on."""
    requests = validated(read_score_requests(spark, data_dir)).where("valid")
    return drift_table(requests, scorable_accounts(spark, data_dir))
