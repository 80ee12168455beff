"""How well the risk label and the risk model would have done in the past."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import rfm
from creditlens.operators.evaluation import roc_auc
from creditlens.plans.features import AS_OF, between, clean_transactions
from creditlens.plans.labeling import SEED, kept_for_training, materialized_accounts
from creditlens.plans.training import LABEL, UNLIMITED_DEPTH, forest_estimator, model_matrix, positive_probability, weighted
from creditlens.session import job, run_dir
from creditlens.sources.tables import read_rfm_centroids

HALF_YEARS = ["2023-07-01T00:00:00Z", "2024-01-01T00:00:00Z", "2024-07-01T00:00:00Z", AS_OF]
LABELED_AT = "2024-07-01T00:00:00Z"


@job
def backtest_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    borders: list[str] = HALF_YEARS,
    n_trees: int = 100,
    max_depth: int = UNLIMITED_DEPTH,
    log: str | None = None,
) -> DataFrame:
    """Fit labeler and forest on the first period, then test them, unchanged, on each later one.

    ``borders`` are the instants between periods, the outer ones included. A
    period sees only its own transactions, so nothing that comes later can
    change an earlier result. Returns one row per later period: how many
    accounts were scored, how many the labeler calls high risk, and the AUC of
    the forest against those labels (null if all have one label). The labeler,
    the forest and the result are written to ``out_dir``.
    """
    out = out_dir or run_dir(spark, "backtest")
    periods = list(zip(borders, borders[1:]))

    def accounts(since: str, until: str) -> DataFrame:
        return materialized_accounts(spark, data_dir, log, since=since, until=until, as_of=until)

    first = accounts(*periods[0])
    labeler = rfm.fit_risk_labeler(first, k=3, starts=10, seed=SEED)
    labeler.save(spark, f"{out}/labeler")
    train = kept_for_training(labeler.assign(first))
    model = forest_estimator(n_trees, max_depth, 1).fit(model_matrix(weighted(train), train.count()))
    model.write().overwrite().save(f"{out}/forest")

    rows = []
    for since, until in periods[1:]:
        scored = positive_probability(model, kept_for_training(labeler.assign(accounts(since, until))))
        result = roc_auc(scored, "p", LABEL).first()
        rows.append((date.fromisoformat(since[:10]), result["n_rows"] or 0, result["n_positive"] or 0, result["auc"]))
    table = spark.createDataFrame(rows, "period_start date, n_accounts bigint, n_high_risk bigint, auc double")
    table.write.mode("overwrite").parquet(f"{out}/periods")
    return spark.read.parquet(f"{out}/periods")


@job
def label_outcomes(
    spark: SparkSession, data_dir: str, labeled_at: str = LABELED_AT, until: str = AS_OF, labeler_version: int | None = None
) -> DataFrame:
    """What accounts did after they were labeled: per label, how many fell silent or committed fraud.

    Accounts are labeled by a stored labeler as if it were ``labeled_at``; only
    earlier rows exist for it. Their rows from then to before ``until`` are the
    outcome. Accounts first seen later are left out.
    """
    accounts = materialized_accounts(spark, data_dir, until=labeled_at, as_of=labeled_at)
    _, labeler, _ = rfm.stored_labeler(accounts, read_rfm_centroids(spark, data_dir), labeler_version)
    clean = clean_transactions(spark, data_dir, ["TransactionId", "AccountId", "TransactionStartTime", "FraudResult"])
    later = (
        between(clean, labeled_at, until)
        .groupBy("AccountId")
        .agg(F.count(F.lit(1)).alias("n_later"), F.max((F.col("FraudResult") == 1).cast("int")).alias("fraud"))
    )
    n_later, fraud = F.coalesce("n_later", F.lit(0)), F.coalesce("fraud", F.lit(0))
    return (
        labeler.assign(accounts)
        .select("AccountId", LABEL)
        .join(later, "AccountId", "left")
        .groupBy(LABEL)
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.avg((n_later == 0).cast("double")).alias("inactive_share"),
            F.avg(fraud.cast("double")).alias("fraud_share"),
            F.avg(n_later.cast("double")).alias("mean_later_count"),
        )
    )
