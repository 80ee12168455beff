"""Backtests, outcomes of labels, replays and what would have changed a decision."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators.what_if import change_shares, nearest_grant
from creditlens.plans import backtest, history, models, scoring, what_if
from creditlens.plans.backtest_sql import LABEL_OUTCOMES_SQL
from creditlens.schemas import MODEL_FEATURES
from tests.compare import assert_same


@pytest.fixture(scope="module")
def champion(spark, small_dir):
    return models.load_champion(spark, small_dir).ensure_leaves()


def plain_grant(forest, row, j, limit):
    """Try one value in every part between the forest's thresholds for this feature."""
    steps = np.unique(forest.threshold[forest.feature == j])
    probes = np.tile(row, (len(steps) + 1, 1))
    probes[:, j] = np.append(steps, steps[-1] + 1)
    grants = forest.predict(probes) < limit
    here = np.searchsorted(steps, row[j])
    down = [steps[k] for k in range(here) if grants[k]]
    up = [steps[k - 1] for k in range(here + 1, len(steps) + 1) if grants[k]]
    if not down and not up:
        return None, None
    if not up or down and row[j] - down[-1] <= up[0] - row[j]:
        return "down", down[-1]
    return "up", up[0]


def test_nearest_grants_equal_trying_every_value(champion):
    draw = np.random.default_rng(4)
    for _ in range(60):
        row = np.array([draw.choice(champion.threshold[champion.feature == j]) + draw.choice([0, 0.01, 50]) for j in range(3)])
        p = champion.predict(row[None])[0]
        for limit in (p, p * draw.random(), 0.0):
            for j in range(3):
                assert nearest_grant(champion, row, j, limit) == plain_grant(champion, row, j, limit)


def test_shares_sum_to_the_change(champion):
    draw = np.random.default_rng(5)
    before, after = (draw.normal(0, 3000, (50, 3)) for _ in range(2))
    shares = change_shares(champion, before, after)
    assert np.allclose(shares.sum(axis=1), champion.predict(after) - champion.predict(before), atol=1e-12)
    after[:, 1] = before[:, 1]
    assert np.allclose(change_shares(champion, before, after)[:, 1], 0)


def test_replay_lists_exactly_the_changed_decisions(spark, small_dir, tmp_path):
    rows = what_if.replay_challenger(spark, small_dir, str(tmp_path / "a")).collect()
    assert rows
    for r in rows:
        low, high = sorted((r["champion_probability"], r["challenger_probability"]))
        assert low < r["threshold_used"] <= high
        assert (r["change"] == "newly denied") == (r["challenger_probability"] == high)
    counts = spark.read.parquet(str(tmp_path / "a/counts")).first()
    assert counts["newly_denied"] + counts["newly_granted"] == len(rows) <= counts["replayed"]
    # With the aliases swapped, the same requests change the other way.
    registry = spark.read.parquet(f"{small_dir}/model_registry.parquet")
    swapped = F.when(F.col("alias") == "champion", "challenger").when(F.col("alias") == "challenger", "champion")
    registry.withColumn("alias", swapped).write.parquet(str(tmp_path / "m/model_registry.parquet"))
    spark.read.parquet(f"{small_dir}/forest_nodes.parquet").write.parquet(str(tmp_path / "m/forest_nodes.parquet"))
    other = what_if.replay_challenger(spark, small_dir, str(tmp_path / "b"), model_dir=str(tmp_path / "m")).collect()
    flip = {"newly denied": "newly granted", "newly granted": "newly denied"}
    assert {r["request_id"]: flip[r["change"]] for r in other} == {r["request_id"]: r["change"] for r in rows}
    registry.where("alias is null").write.parquet(str(tmp_path / "n/model_registry.parquet"))
    assert what_if.replay_challenger(spark, small_dir, str(tmp_path / "c"), model_dir=str(tmp_path / "n")).count() == 0


def test_every_denied_request_has_a_remedy_row_per_feature(spark, small_dir, tmp_path):
    got = what_if.denial_remedies(spark, small_dir).collect()
    decided = scoring.score_requests_batch(spark, small_dir, out_dir=str(tmp_path / "s"), audit_path=str(tmp_path / "audit"))
    denied = {r["request_id"] for r in decided.where("is_high_risk = 1").collect()}
    assert sorted((r["request_id"], r["feature"]) for r in got) == sorted((i, f) for i in denied for f in MODEL_FEATURES)


def test_rises_of_risk_are_explained(spark, small_dir):
    rises = history.explain_risk_rises(spark, small_dir).collect()
    assert rises
    for r in rises:
        assert r["probability"] > r["probability_before"] and r["share"] > 0 and r["value"] != r["value_before"]
        assert r["reason"].startswith("Risk increased due to ") and r["reason"].endswith(f" in {r['top_feature']}")
        assert ("drop" in r["reason"]) == (r["value"] < r["value_before"])


def test_later_rows_never_change_an_earlier_result(spark, small_dir, tmp_path):
    small = {"n_trees": 8, "max_depth": 5}
    full = backtest.backtest_risk_model(spark, small_dir, str(tmp_path / "full"), **small).orderBy("period_start").collect()
    assert [str(r["period_start"]) for r in full] == ["2024-01-01", "2024-07-01"]
    assert all(0 <= r["auc"] <= 1 and 0 < r["n_high_risk"] < r["n_accounts"] for r in full)
    log = spark.read.parquet(f"{small_dir}/transactions.parquet")
    log.where("not TransactionStartTime like '2024-0[789]%' and TransactionStartTime < '2024-06-30'").write.parquet(str(tmp_path / "cut/transactions.parquet"))
    borders = backtest.HALF_YEARS[:2] + ["2024-06-29T00:00:00Z"]
    cut, whole = (backtest.backtest_risk_model(spark, d, str(tmp_path / n), borders=borders, **small).collect() for n, d in (("x", str(tmp_path / "cut")), ("y", small_dir)))
    assert cut == whole


def test_label_outcomes_match_their_sql(spark, mid_dir, data_root):
    for folder in (mid_dir, f"{data_root}/odd"):
        assert_same(backtest.label_outcomes(spark, folder), LABEL_OUTCOMES_SQL, folder, ["is_high_risk"])
