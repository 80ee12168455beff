"""Proxy risk labels: RFM standardization, clustering, stored labelers, splits and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators import rfm
from creditlens.operators import split as splitting
from creditlens.plans.features import account_table
from creditlens.schemas import MODEL_FEATURES, RFM_FEATURES
from creditlens.session import job, run_dir
from creditlens.sources.tables import read_rfm_centroids

SEED = 42


def materialized_accounts(spark: SparkSession, data_dir: str, log: str | None = None, **period: str | None) -> DataFrame:
    """The account table, written once to the shared folder and read back.

    Labeling and scoring read it several times (moments, k-means passes,
    labels); writing it computes the features once and cuts the lineage back
    to the raw log, so a lost executor recomputes nothing upstream. ``period``
    (since, until, as_of) limits it in time, as in ``account_table``.
    """
    path = f"{run_dir(spark, 'accounts')}/account_features"
    account_table(spark, data_dir, log=log, **period).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@job
def rfm_scaler_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, population deviation and scale of recency_days, txn_count and amount_sum."""
    accounts = materialized_accounts(spark, data_dir)
    return rfm.moments_table(spark, rfm.fit_moments(accounts))


@job
def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = materialized_accounts(spark, data_dir)
    moments = rfm.fit_moments(accounts)
    return accounts.select("AccountId", *rfm.standardized(moments))


def fitted_labeler(spark: SparkSession, data_dir: str, starts: int = 10) -> tuple[DataFrame, rfm.RiskLabeler]:
    accounts = materialized_accounts(spark, data_dir)
    return accounts, rfm.fit_risk_labeler(accounts, k=3, starts=starts, seed=SEED)


@job
def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's cluster (0 = least active) and its cluster's centroid."""
    accounts, labeler = fitted_labeler(spark, data_dir)
    coords = {cid: c for cid, c in labeler.centroids}
    out = labeler.assign(accounts).select("AccountId", "cluster_id")
    for i, f in enumerate(RFM_FEATURES):
        value = F.lit(None).cast("double")
        for cid, c in coords.items():
            value = F.when(F.col("cluster_id") == cid, F.lit(float(c[i]))).otherwise(value)
        out = out.withColumn(f"c_{f}", value)
    return out


@job
def fit_risk_labeler(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the labeler; label every account (1 in the least active cluster)."""
    accounts, labeler = fitted_labeler(spark, data_dir)
    labeler.save(spark, f"{out_dir or run_dir(spark, 'labeler')}/labeler")
    return labeler.assign(accounts).select("AccountId", "cluster_id", "is_high_risk")


def _stored(spark: SparkSession, data_dir: str, version: int | None = None):
    accounts = materialized_accounts(spark, data_dir)
    version, labeler, activity = rfm.stored_labeler(accounts, read_rfm_centroids(spark, data_dir), version)
    return accounts, version, labeler, activity


@job
def cluster_activity(spark: SparkSession, data_dir: str, labeler_version: int | None = None) -> DataFrame:
    return _stored(spark, data_dir, labeler_version)[3]


def labeled_accounts(spark: SparkSession, data_dir: str, labeler_version: int | None = None) -> DataFrame:
    """Account features with labeler_version, cluster_id and is_high_risk from stored centroids."""
    accounts, version, labeler, _ = _stored(spark, data_dir, labeler_version)
    return labeler.assign(accounts).withColumn("labeler_version", F.lit(int(version)))


@job
def label_accounts(spark: SparkSession, data_dir: str, labeler_version: int | None = None) -> DataFrame:
    return labeled_accounts(spark, data_dir, labeler_version).select(
        "AccountId", "labeler_version", "cluster_id", "is_high_risk"
    )


@job
def label_flips(spark: SparkSession, data_dir: str, version_a: int = 1, version_b: int = 2) -> DataFrame:
    """Accounts whose label differs between two labeler versions: both labels in one projection, one aggregate."""
    accounts = materialized_accounts(spark, data_dir)
    centroids = read_rfm_centroids(spark, data_dir)
    _, a, _ = rfm.stored_labeler(accounts, centroids, version_a)
    _, b, _ = rfm.stored_labeler(accounts, centroids, version_b)
    both = b.assign(a.assign(accounts, "a_"), "b_").select(
        F.col("a_is_high_risk").alias("a"), F.col("b_is_high_risk").alias("b")
    )
    return both.agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("high_risk_v1"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("high_risk_v2"),
        F.count_if(F.col("a") != F.col("b")).alias("flips"),
    ).withColumn(
        "agreement", F.when(F.col("n_accounts") > 0, F.lit(1.0) - F.col("flips") / F.col("n_accounts"))
    )


@job
def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = labeled_accounts(spark, data_dir)
    per = labeled.groupBy("is_high_risk").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.avg("max_velocity").alias("mean_max_velocity"),
        F.avg("avg_momentum").alias("mean_avg_momentum"),
    )
    total = labeled.agg(F.count(F.lit(1))).scalar()
    return per.select(
        "is_high_risk",
        "n_accounts",
        (F.col("n_accounts") / total).alias("share"),
        "mean_max_velocity",
        "mean_avg_momentum",
    )


def kept_for_training(labeled: DataFrame) -> DataFrame:
    """Accounts whose three model features are all known."""
    cond = F.lit(True)
    for f in MODEL_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return labeled.where(cond)


def split_labeled(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    kept = kept_for_training(labeled_accounts(spark, data_dir))
    return splitting.stratified_split(kept, "AccountId", "is_high_risk", seed=seed)


@job
def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return split_labeled(spark, data_dir, seed).select("AccountId", "is_high_risk", "split")


@job
def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_for_training(labeled_accounts(spark, data_dir))
    return splitting.class_weights(kept, "is_high_risk")


@job
def label_drift(spark: SparkSession, data_dir: str, labeler_version: int | None = None) -> DataFrame:
    """How far a labeler refitted on today's accounts has drifted from a stored version.

    Both labelers standardize with the same moments (those of today's
    accounts), so their centroids share one space. One row per stored
    cluster: its accounts, the refitted cluster that took most of them
    (ties to the lower id), the share of its accounts that went there, the
    distance between the two centroids, and whether each calls its cluster
    high risk. Both labels come from one projection, so the comparison is a
    single small aggregate.
    """
    accounts = materialized_accounts(spark, data_dir)
    version, stored, _ = rfm.stored_labeler(accounts, read_rfm_centroids(spark, data_dir), labeler_version)
    refit = rfm.fit_risk_labeler(accounts, k=len(stored.centroids), starts=10, seed=SEED)
    both = refit.assign(stored.assign(accounts, "s_"), "r_")
    pairs = both.groupBy(F.col("s_cluster_id").alias("cluster_id"), F.col("r_cluster_id").alias("refit_cluster_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_cluster = pairs.groupBy("cluster_id").agg(F.sum("n").alias("n_accounts"))
    best = Window.partitionBy("cluster_id").orderBy(F.desc("n"), F.asc("refit_cluster_id"))
    matched = (
        pairs.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .join(per_cluster, "cluster_id")
        .select("cluster_id", "n_accounts", "refit_cluster_id", (F.col("n") / F.col("n_accounts")).alias("overlap"))
    )
    shift = F.lit(None).cast("double")
    refit_coords = dict(refit.centroids)
    for cid, coords in stored.centroids:
        for rid, rcoords in refit_coords.items():
            d = sum((a - b) ** 2 for a, b in zip(coords, rcoords)) ** 0.5
            shift = F.when((F.col("cluster_id") == cid) & (F.col("refit_cluster_id") == rid), F.lit(float(d))).otherwise(shift)
    ids = spark.createDataFrame([(int(c),) for c, _ in stored.centroids], "cluster_id int")
    return ids.join(matched, "cluster_id", "left").select(
        F.lit(int(version)).alias("labeler_version"),
        "cluster_id",
        F.coalesce(F.col("n_accounts"), F.lit(0)).cast("bigint").alias("n_accounts"),
        F.col("refit_cluster_id").cast("int").alias("refit_cluster_id"),
        "overlap",
        shift.alias("centroid_shift"),
        (F.col("cluster_id") == F.lit(stored.high_risk)).alias("high_risk_stored"),
        (F.col("refit_cluster_id") == F.lit(refit.high_risk)).alias("high_risk_refit"),
    )
