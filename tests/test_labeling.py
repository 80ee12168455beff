import numpy as np
import pytest

from creditlens.operators import rfm
from creditlens.operators.split import class_weights, stratified_split, holdout_quotas
from creditlens.plans import features, labeling, labeling_sql
from tests.compare import assert_same

CASES = [
    (labeling.rfm_scaler_moments, labeling_sql.RFM_SCALER_MOMENTS_SQL, ["feature"]),
    (labeling.rfm_standardized, labeling_sql.RFM_STANDARDIZED_SQL, ["AccountId"]),
    (labeling.cluster_activity, labeling_sql.CLUSTER_ACTIVITY_SQL, ["cluster_id"]),
    (labeling.label_accounts, labeling_sql.LABEL_ACCOUNTS_SQL, ["AccountId"]),
    (labeling.label_flips, labeling_sql.LABEL_FLIPS_SQL, ["n_accounts"]),
    (labeling.risk_segments, labeling_sql.RISK_SEGMENTS_SQL, ["is_high_risk"]),
    (labeling.stratified_split, labeling_sql.STRATIFIED_SPLIT_SQL, ["AccountId"]),
    (labeling.class_weights, labeling_sql.CLASS_WEIGHTS_SQL, ["is_high_risk"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_labeling_jobs_match_their_sql(spark, mid_dir, job, sql, keys):
    assert_same(job(spark, mid_dir), sql, mid_dir, keys, rel=1e-7, abs_=1e-9)


RFM_CASE = [
    ("a1", 2, 1, 5000.0), ("a2", 3, 2, 5100.0), ("a3", 4, 3, 5200.0),
    ("a4", 200, 20, 100.0), ("a5", 205, 21, 110.0), ("a6", 210, 22, 120.0),
    ("a7", 10, 90, 9000.0), ("a8", 12, 92, 9100.0), ("a9", 14, 94, 9200.0),
]


@pytest.mark.parametrize("seed", [42, 7, 1234])
def test_labeler_calls_the_least_frequent_cluster_high_risk(spark, seed, tmp_path):
    accounts = spark.createDataFrame(RFM_CASE, "AccountId string, recency_days long, txn_count long, amount_sum double")
    labeler = rfm.fit_risk_labeler(accounts, k=3, starts=3, seed=seed)
    got = {r["AccountId"]: r["is_high_risk"] for r in labeler.assign(accounts).collect()}
    assert got == {a: int(a in ("a1", "a2", "a3")) for a, *_ in RFM_CASE}
    labeler.save(spark, str(tmp_path / "labeler"))
    again = rfm.RiskLabeler.load(spark, str(tmp_path / "labeler"))
    assert {r["AccountId"]: r["is_high_risk"] for r in again.assign(accounts).collect()} == got


def test_labeler_needs_k_distinct_points(spark):
    accounts = spark.createDataFrame([("a", 1, 1, 1.0), ("b", 1, 1, 1.0), ("c", 2, 2, 2.0)], "AccountId string, recency_days long, txn_count long, amount_sum double")
    with pytest.raises(ValueError):
        rfm.fit_risk_labeler(accounts, k=3, starts=1)


def test_cluster_sums_of_all_starts_equal_a_plain_sum(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(400, 2)), 3)
    points = spark.createDataFrame([(str(i), *map(float, p)) for i, p in enumerate(x)], "AccountId string, a double, b double").repartition(5)
    centers = rfm.starting_centers(points, ["a", "b"], k=3, starts=4, seed=1)
    assert {tuple(c) for c in centers.reshape(-1, 2)} <= {tuple(p) for p in x}
    assert all(len({tuple(c) for c in start}) == 3 for start in centers)
    members, sums, cost = rfm.cluster_sums(points, ["a", "b"], centers)
    for s, start in enumerate(centers):
        distance = ((x[:, None] - start) ** 2).sum(axis=2)
        for c in range(3):
            own = distance.argmin(axis=1) == c
            assert members[s, c] == own.sum() and np.allclose(sums[s, c], x[own].sum(axis=0)) and np.isclose(cost[s, c], distance[own, c].sum())


def test_fitted_clusters_are_local_optimum(spark, mid_dir):
    clusters = labeling.rfm_clusters(spark, mid_dir)
    z = labeling.rfm_standardized(spark, mid_dir)
    rows = clusters.join(z, "AccountId").collect()
    cents = {r["cluster_id"]: (r["c_recency_days"], r["c_txn_count"], r["c_amount_sum"]) for r in rows}
    assert sorted(cents) == [0, 1, 2]
    for r in rows:
        p = (r["z_recency_days"], r["z_txn_count"], r["z_amount_sum"])
        d = {c: sum((a - b) ** 2 for a, b in zip(p, v)) for c, v in cents.items()}
        assert d[r["cluster_id"]] <= min(d.values()) + 1e-9
    accounts = features.account_features(spark, mid_dir)
    assert clusters.select("AccountId").distinct().count() == accounts.count() == len(rows)


def test_holdout_quotas():
    assert holdout_quotas({0: 80, 1: 20}) == {0: 16, 1: 4}
    q = holdout_quotas({0: 7, 1: 3, 2: 5})
    assert sum(q.values()) == 3
    with pytest.raises(ValueError):
        holdout_quotas({0: 10, 1: 1})


def test_split_is_exact_and_does_not_depend_on_partitioning(spark):
    rows = [(f"k{i}", int(i < 20)) for i in range(100)]
    df = spark.createDataFrame(rows, "key string, label int")
    a = {r["key"]: r["split"] for r in stratified_split(df, "key", "label").collect()}
    b = {r["key"]: r["split"] for r in stratified_split(df.repartition(7), "key", "label").collect()}
    assert a == b
    test = [k for k, s in a.items() if s == "test"]
    assert len(test) == 20 and sum(1 for k in test if int(k[1:]) < 20) == 4


def test_class_weights_small_case(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "label int")
    got = {r["label"]: r["weight"] for r in class_weights(df, "label").collect()}
    assert got == {0: 0.625, 1: 2.5}


def test_fitted_labeler_laws(spark, small_dir, tmp_path):
    labels = labeling.fit_risk_labeler(spark, small_dir, out_dir=str(tmp_path))
    accounts = features.account_features(spark, small_dir)
    rows = labels.join(accounts, "AccountId").collect()
    assert len(rows) == accounts.count()
    means = {}
    for r in rows:
        means.setdefault(r["cluster_id"], []).append(r["txn_count"])
    mean = {c: sum(v) / len(v) for c, v in means.items()}
    high = {r["cluster_id"] for r in rows if r["is_high_risk"] == 1}
    assert len(high) == 1 and mean[high.pop()] == min(mean.values())
    saved = rfm.RiskLabeler.load(spark, str(tmp_path / "labeler"))
    again = {r["AccountId"]: r["is_high_risk"] for r in saved.assign(accounts).collect()}
    assert again == {r["AccountId"]: r["is_high_risk"] for r in rows}


def test_label_drift_laws(spark, small_dir):
    drift = labeling.label_drift(spark, small_dir).collect()
    accounts = features.account_features(spark, small_dir).count()
    assert sorted(r["cluster_id"] for r in drift) == [0, 1, 2]
    assert sum(r["n_accounts"] for r in drift) == accounts
    for r in drift:
        if r["n_accounts"]:
            assert 0 < r["overlap"] <= 1 and r["centroid_shift"] >= 0 and r["refit_cluster_id"] in (0, 1, 2)
