"""Proxy risk labels from recency, frequency and monetary value (RFM).

Accounts are standardized with population moments, clustered with k-means,
and the cluster whose accounts transact least often is called high risk.
Only model-sized state (three moments, k centroids) ever reaches the driver;
assignment is a projection with the centroids as literals, so labeling a
table is a map-only pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.schemas import RFM_FEATURES


@dataclass
class Moments:
    """Population mean and deviation of each feature; ``scale`` is the deviation, or 1 when it is 0."""

    n: int
    mean: dict[str, float]
    std_pop: dict[str, float]

    def scale(self, feature: str) -> float:
        s = self.std_pop[feature]
        return s if s else 1.0


def fit_moments(accounts: DataFrame, features: list[str] = RFM_FEATURES) -> Moments:
    """One aggregate pass: n, mean and population deviation of each feature."""
    row = accounts.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features],
    ).first()
    return Moments(
        n=int(row["n"]),
        mean={f: row[f"m_{f}"] for f in features},
        std_pop={f: row[f"s_{f}"] for f in features},
    )


def moments_table(spark: SparkSession, moments: Moments) -> DataFrame:
    rows = [
        (f, moments.n, moments.mean[f], moments.std_pop[f], moments.scale(f) if moments.n else None)
        for f in moments.mean
    ]
    return spark.createDataFrame(rows, "feature string, n bigint, mean double, std_pop double, scale double")


def standardized(moments: Moments, features: list[str] = RFM_FEATURES, prefix: str = "") -> list[Column]:
    """z-score expressions (x - mean) / scale, named ``<prefix>z_<feature>``."""
    return [
        ((F.col(f).cast("double") - F.lit(moments.mean[f])) / F.lit(moments.scale(f))).alias(f"{prefix}z_{f}")
        for f in features
    ]


def nearest(centroids: list[tuple[int, list[float]]], z: list[Column]) -> Column:
    """Id of the centroid nearest in Euclidean distance; ties go to the lowest id."""
    candidates = [
        F.struct(
            sum(((zc - F.lit(float(c))) * (zc - F.lit(float(c))) for zc, c in zip(z, coords)), F.lit(0.0)).alias("d"),
            F.lit(int(cid)).alias("id"),
        )
        for cid, coords in centroids
    ]
    return F.array_min(F.array(*candidates))["id"]


@dataclass
class RiskLabeler:
    """Fitted labeler: moments, centroids (id, coordinates) and the high-risk cluster id."""

    moments: Moments
    centroids: list[tuple[int, list[float]]]
    high_risk: int
    features: list[str] = field(default_factory=lambda: list(RFM_FEATURES))

    def assign(self, accounts: DataFrame, prefix: str = "") -> DataFrame:
        """Add z-scores, ``cluster_id`` and ``is_high_risk`` (0/1), each name prefixed; a map-only projection."""
        zs = standardized(self.moments, self.features, prefix)
        with_z = accounts.select("*", *zs)
        z = [F.col(f"{prefix}z_{f}") for f in self.features]
        return with_z.withColumn(f"{prefix}cluster_id", nearest(self.centroids, z)).withColumn(
            f"{prefix}is_high_risk", (F.col(f"{prefix}cluster_id") == F.lit(self.high_risk)).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the labeler as a small table: one row per moment and per centroid."""
        rows = [
            ("moment", f, None, self.moments.n, self.moments.mean[f], self.moments.std_pop[f], None)
            for f in self.features
        ] + [
            ("centroid", None, cid, None, None, None, [float(x) for x in coords])
            for cid, coords in self.centroids
        ] + [("high_risk", None, self.high_risk, None, None, None, None)]
        schema = (
            "kind string, feature string, cluster_id int, n bigint, mean double, std_pop double, "
            "coordinates array<double>"
        )
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RiskLabeler":
        rows = spark.read.parquet(path).collect()
        moments_rows = [r for r in rows if r["kind"] == "moment"]
        order = list(RFM_FEATURES)
        moments = Moments(
            n=int(moments_rows[0]["n"]),
            mean={r["feature"]: r["mean"] for r in moments_rows},
            std_pop={r["feature"]: r["std_pop"] for r in moments_rows},
        )
        centroids = sorted((r["cluster_id"], list(r["coordinates"])) for r in rows if r["kind"] == "centroid")
        high = next(r["cluster_id"] for r in rows if r["kind"] == "high_risk")
        return RiskLabeler(moments, centroids, high, order)


def fit_partitions(rows: int, rows_per_partition: int = 100_000) -> int:
    """How many partitions a table of ``rows`` is fitted on: it grows with the data, not with the cluster."""
    return max(8, -(-rows // rows_per_partition))


def _points(accounts: DataFrame, moments: Moments, features: list[str]) -> DataFrame:
    """Standardized points, spread by their number and not by the input's partitions."""
    with_z = accounts.select("AccountId", F.col("txn_count").cast("double").alias("txn_count"), *standardized(moments, features))
    return with_z.repartition(max(1, -(-moments.n // 50_000)), "AccountId")


def starting_centers(points: DataFrame, z: list[str], k: int, starts: int, seed: int) -> np.ndarray:
    """``k`` spread-out points for each start, as an array (starts, k, features).

    Every next centre is drawn from all points with odds proportional to the
    squared distance to the centres so far, so a lone far account is rarely
    missed. A draw is the smallest of exponential times at these rates, which is
    one aggregate for all starts; the times come from a hash of the account.
    """
    chosen: list[list[list[float]]] = [[] for _ in range(starts)]
    for step in range(k):
        draws = []
        for start, centers in enumerate(chosen):
            uniform = (F.pmod(F.xxhash64("AccountId", F.lit(seed), F.lit(start * k + step)), F.lit(2**52)) + 0.5) / F.lit(2.0**52)
            distances = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(z, center)) for center in centers]
            rate = F.least(*distances) if len(distances) > 1 else distances[0] if distances else F.lit(1.0)
            draws.append(F.min(F.when(rate > 0, F.struct((-F.log(uniform) / rate).alias("time"), *z))).alias(f"start{start}"))
        for centers, drawn in zip(chosen, points.agg(*draws).first()):
            if drawn is None:
                raise ValueError(f"k-means needs at least {k} distinct points, found {step}")
            centers.append([float(v) for v in drawn[1:]])
    return np.array(chosen)


def cluster_sums(points: DataFrame, z: list[str], centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(members, coordinate sums, squared distance) of every cluster of every start, from one pass over the points."""
    starts, k, d = centers.shape
    sums = [f"s{i}" for i in range(d)]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((starts, k, d + 2))
        for batch in batches:
            x = batch.to_numpy(dtype=np.float64)
            weights = np.column_stack([np.ones(len(x)), x])
            for start in range(starts):
                distance = ((x[:, None, :] - centers[start]) ** 2).sum(axis=2)
                own = distance.argmin(axis=1)
                member = own[:, None] == np.arange(k)
                total[start, :, :-1] += member.T.astype(np.float64) @ weights
                total[start, :, -1] += np.bincount(own, distance.min(axis=1), minlength=k)
        out = pd.DataFrame(total.reshape(-1, d + 2), columns=["n", *sums, "cost"])
        yield out.assign(cluster=np.arange(starts * k))

    schema = ", ".join(f"{c} double" for c in ["n", *sums, "cost"]) + ", cluster int"
    parts = points.select(*z).mapInPandas(add, schema)
    rows = parts.groupBy("cluster").agg(*[F.sum(c).alias(c) for c in ["n", *sums, "cost"]]).orderBy("cluster").collect()
    table = np.array([r[1:] for r in rows]).reshape(starts, k, d + 2)
    return table[:, :, 0], table[:, :, 1:-1], table[:, :, -1]


def best_centers(points: DataFrame, z: list[str], k: int, starts: int, seed: int, max_iter: int, tol: float) -> np.ndarray:
    """The centres (k, features) of the start with the lowest total squared distance.

    All starts move their centres in the same passes, so the points are read
    as often for ten starts as for one. Starts of equal cost go to the earliest.
    """
    centers = starting_centers(points, z, k, starts, seed)
    cost, usable, moving = np.zeros(starts), np.ones(starts, dtype=bool), np.arange(starts)
    for _ in range(max_iter):
        members, sums, distance = cluster_sums(points, z, centers[moving])
        moved = np.where(members[:, :, None] > 0, sums / np.maximum(members, 1)[:, :, None], centers[moving])
        shift = np.sqrt(((moved - centers[moving]) ** 2).sum(axis=2)).max(axis=1)
        centers[moving], cost[moving], usable[moving] = moved, distance.sum(axis=1), (members > 0).all(axis=1)
        moving = moving[shift > tol]
        if len(moving) == 0:
            break
    if not usable.any():
        raise ValueError("no k-means start produced k non-empty clusters")
    cost[~usable] = np.inf
    return centers[np.flatnonzero(cost <= cost.min() * (1 + 1e-9))[0]]


def fit_risk_labeler(
    accounts: DataFrame,
    k: int = 3,
    starts: int = 10,
    seed: int = 42,
    max_iter: int = 100,
    tol: float = 1e-6,
    features: list[str] = RFM_FEATURES,
) -> RiskLabeler:
    """Standardize, run k-means from ``starts`` seeded starts, keep the lowest cost.

    Clusters are renumbered 0..k-1 by mean unscaled txn_count ascending, then
    centroid coordinates, so ids do not depend on the seed; cluster 0 is then
    the least active one and is called high risk. Reported centroids are the
    means of their members' points.
    """
    moments = fit_moments(accounts, features)
    points = _points(accounts, moments, features).cache()
    try:
        names = [f"z_{f}" for f in features]
        z = [F.col(c) for c in names]
        centers = [(i, [float(v) for v in c]) for i, c in enumerate(best_centers(points, names, k, starts, seed, max_iter, tol))]
        previous = centers
        seen = set()
        # Settle to a fixed point: assign each point to its nearest centre and
        # move each centre to its members' mean, until no point changes
        # cluster; the reported centroids are then exactly the means of their
        # final members and every point is nearest to its own centroid.
        while True:
            rows = (
                points.withColumn("_c", nearest(centers, z))
                .withColumn("_changed", (nearest(previous, z) != F.col("_c")).cast("int"))
                .groupBy("_c")
                .agg(
                    F.avg("txn_count").alias("mean_count"),
                    F.sum("_changed").alias("changed"),
                    *[F.avg(c).alias(f"m{i}") for i, c in enumerate(z)],
                )
                .collect()
            )
            if len(rows) < k:
                raise ValueError("k-means left a cluster empty")
            if centers is not previous and sum(r["changed"] for r in rows) == 0:
                break
            previous, centers = centers, sorted(
                (r["_c"], [r[f"m{i}"] for i in range(len(features))]) for r in rows
            )
            state = tuple(tuple(c) for _, c in centers)
            if state in seen and state != tuple(tuple(c) for _, c in previous):
                raise ValueError("k-means alternates between equally good clusterings")
            seen.add(state)
    finally:
        points.unpersist()
    ranked = sorted(
        rows, key=lambda r: (r["mean_count"], *[r[f"m{i}"] for i in range(len(features))])
    )
    centroids = [(new_id, [r[f"m{i}"] for i in range(len(features))]) for new_id, r in enumerate(ranked)]
    return RiskLabeler(moments, centroids, 0, list(features))


def stored_labeler(
    accounts: DataFrame, centroids: DataFrame, version: int | None = None, features: list[str] = RFM_FEATURES
) -> tuple[int, RiskLabeler, DataFrame]:
    """A labeler from stored centroids, with moments fitted on ``accounts``.

    Returns (version, labeler, activity): ``activity`` has one row per cluster
    of the version, empty ones included, with n_accounts, mean_txn_count and
    is_high_risk: the non-empty cluster with the lowest mean count, ties to
    the lowest id.
    """
    if version is None:
        version = centroids.agg(F.max("labeler_version")).first()[0]
    rows = centroids.where(F.col("labeler_version") == version).orderBy("cluster_id").collect()
    if not rows:
        raise ValueError(f"no centroids stored for labeler version {version}")
    if len(rows) > 10_000:
        raise ValueError("too many centroids to use as literals")
    cents = [(r["cluster_id"], [float(r[f]) for f in features]) for r in rows]
    moments = fit_moments(accounts, features)
    provisional = RiskLabeler(moments, cents, -1, list(features))
    activity = cluster_activity(provisional.assign(accounts), cents, version)
    high = activity.where(F.col("is_high_risk")).select("cluster_id").first()
    labeler = RiskLabeler(moments, cents, high[0] if high else -1, list(features))
    return version, labeler, activity


def cluster_activity(assigned: DataFrame, centroids: list[tuple[int, list[float]]], version: int) -> DataFrame:
    """Per cluster: accounts, mean unscaled txn_count and the high-risk flag (empty clusters kept)."""
    spark = assigned.sparkSession
    ids = spark.createDataFrame([(int(c),) for c, _ in centroids], "cluster_id int")
    per = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.avg(F.col("txn_count").cast("double")).alias("mean_txn_count")
    )
    table = ids.join(per, "cluster_id", "left").select(
        F.lit(int(version)).alias("labeler_version"),
        "cluster_id",
        F.coalesce(F.col("n_accounts"), F.lit(0)).cast("bigint").alias("n_accounts"),
        "mean_txn_count",
    )
    from pyspark.sql import Window

    first = Window.orderBy(F.asc_nulls_last("mean_txn_count"), F.asc("cluster_id"))
    return table.withColumn(
        "is_high_risk", (F.row_number().over(first) == 1) & (F.col("n_accounts") > 0)
    )
