import numpy as np
import pytest

from creditlens.operators.evaluation import roc_auc
from creditlens.operators.forest import compile_forests, explain_forest, score_forests
from creditlens.plans import models, models_sql
from creditlens.schemas import FOREST_NODES, MODEL_FEATURES
from tests.compare import assert_same

CASES = [
    (models.forest_probability, models_sql.FOREST_PROBABILITY_SQL, ["AccountId", "model_version"]),
    (models.score_accounts, models_sql.SCORE_ACCOUNTS_SQL, ["AccountId"]),
    (models.model_auc, models_sql.MODEL_AUC_SQL, ["model_version"]),
    (models.champion_challenger, models_sql.CHAMPION_CHALLENGER_SQL, ["champion_version"]),
    (models.tree_shap, models_sql.TREE_SHAP_SQL, ["AccountId"]),
    (models.global_importance, models_sql.GLOBAL_IMPORTANCE_SQL, ["feature"]),
    (models.account_risk_report, models_sql.ACCOUNT_RISK_REPORT_SQL, ["AccountId"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_jobs_match_their_sql(spark, mid_dir, job, sql, keys):
    assert_same(job(spark, mid_dir), sql, mid_dir, keys, rel=1e-7, abs_=1e-9)


# One tree, root cover 100: amount_mean <= 100 gives 0.1 (cover 50); otherwise
# max_velocity <= 2 gives 0.4 (cover 30), else 0.9 (cover 20).
TOY = [
    (1, 0, 0, 1, 2, "amount_mean", 100.0, 65.0, 35.0),
    (1, 0, 1, None, None, None, None, 45.0, 5.0),
    (1, 0, 2, 3, 4, "max_velocity", 2.0, 20.0, 30.0),
    (1, 0, 3, None, None, None, None, 18.0, 12.0),
    (1, 0, 4, None, None, None, None, 2.0, 18.0),
]


def test_toy_tree_shap(spark):
    nodes = spark.createDataFrame(TOY, FOREST_NODES)
    forest = compile_forests(nodes, [1], MODEL_FEATURES)[1]
    rows = spark.createDataFrame(
        [("r1", 500.0, 0.7, 1500.0), ("r2", 10.0, 0.1, 10.0), ("r3", 100.0, 0.0, 2.0)],
        "id string, amount_mean double, avg_momentum double, max_velocity double",
    )
    got = {r["id"]: r for r in explain_forest(rows, forest, ["id"], MODEL_FEATURES).collect()}
    want = {"r1": (0.9, 0.325, 0.0, 0.225), "r2": (0.1, -0.325, 0.0, 0.075), "r3": (0.1, -0.2, 0.0, -0.05)}
    for k, (p, a, m, v) in want.items():
        r = got[k]
        assert abs(r["base_value"] - 0.35) < 1e-12
        assert np.allclose([r["probability"], r["phi_amount_mean"], r["phi_avg_momentum"], r["phi_max_velocity"]], [p, a, m, v])


def test_tabulated_contributions_equal_those_of_every_leaf(spark, small_dir):
    forest = models.load_champion(spark, small_dir).ensure_tables()
    rng = np.random.default_rng(3)
    # Random rows, and rows that lie exactly on the forest's thresholds.
    splits = forest.threshold[forest.feature >= 0]
    x = np.concatenate([rng.lognormal(4, 3, (500, 3)) * rng.choice([-1, 1], (500, 3)), rng.choice(splits, (500, 3))])
    assert forest.tables is not None
    assert np.abs(forest.shap(x) - forest.shap_by_leaf(x)).max() < 1e-12


def test_shap_is_additive_on_stored_forests(spark, mid_dir):
    explained = models.tree_shap(spark, mid_dir).toPandas()
    total = explained.base_value + explained.phi_amount_mean + explained.phi_avg_momentum + explained.phi_max_velocity
    assert np.allclose(total, explained.probability, atol=1e-12)
    assert explained.base_value.nunique() == 1


def test_every_tree_counts_equally(spark):
    two = TOY + [(1, 1, 0, None, None, None, None, 1.0, 0.0)]
    nodes = spark.createDataFrame(two, FOREST_NODES)
    forest = compile_forests(nodes, [1], MODEL_FEATURES)[1]
    rows = spark.createDataFrame([("r", 500.0, 0.0, 1500.0)], "id string, amount_mean double, avg_momentum double, max_velocity double")
    assert score_forests(rows, {1: forest}, ["id"], MODEL_FEATURES).first()["probability"] == pytest.approx(0.45)


def test_auc_small_case(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "p double, y int")
    assert roc_auc(df, "p", "y").first()["auc"] == 0.875
    one_class = spark.createDataFrame([(0.1, 1), (0.4, 1)], "p double, y int")
    assert roc_auc(one_class, "p", "y").first()["auc"] is None


def test_account_risk_report_agrees_with_scores_and_contributions(spark, mid_dir):
    report = {r["AccountId"]: r for r in models.account_risk_report(spark, mid_dir).collect()}
    scores = {r["AccountId"]: r for r in models.score_accounts(spark, mid_dir).collect()}
    shap = {r["AccountId"]: r for r in models.tree_shap(spark, mid_dir).collect()}
    assert report.keys() == scores.keys() == shap.keys()
    for account, r in report.items():
        assert r["probability"] == pytest.approx(scores[account]["probability"], abs=1e-12)
        assert r["is_high_risk"] == scores[account]["is_high_risk"]
        assert r["outcome"] == ("LOAN DENIED" if r["is_high_risk"] else "LOAN GRANTED")
        phis = [round(shap[account][f"phi_{f}"], 4) for f in MODEL_FEATURES]
        best = max(range(3), key=lambda i: (abs(phis[i]), -i))
        assert r["top_feature"] == MODEL_FEATURES[best]


def test_nodes_without_a_complete_split_are_leaves(spark):
    # The toy tree with its second split damaged: no threshold at node 2.
    broken = [r if r[2] != 2 else (1, 0, 2, 3, 4, "max_velocity", None, 20.0, 30.0) for r in TOY]
    forest = compile_forests(spark.createDataFrame(broken, FOREST_NODES), [1], MODEL_FEATURES)[1]
    rows = spark.createDataFrame([("r", 500.0, 0.7, 1500.0)], "id string, amount_mean double, avg_momentum double, max_velocity double")
    r = explain_forest(rows, forest, ["id"], MODEL_FEATURES).first()
    assert r["probability"] == pytest.approx(0.6)
    assert r["base_value"] + r["phi_amount_mean"] + r["phi_avg_momentum"] + r["phi_max_velocity"] == pytest.approx(0.6)
    assert r["phi_max_velocity"] == 0.0
    # A child id that is not stored, and a child pointing back to the root.
    dangling = [r if r[2] != 0 else (1, 0, 0, 1, 9, "amount_mean", 100.0, 65.0, 35.0) for r in TOY]
    forest = compile_forests(spark.createDataFrame(dangling, FOREST_NODES), [1], MODEL_FEATURES)[1]
    assert forest.predict(np.array([[500.0, 0.0, 0.0]]))[0] == pytest.approx(0.35)
    looped = [r if r[2] != 2 else (1, 0, 2, 0, 4, "max_velocity", 2.0, 20.0, 30.0) for r in TOY]
    forest = compile_forests(spark.createDataFrame(looped, FOREST_NODES), [1], MODEL_FEATURES)[1]
    assert forest.predict(np.array([[500.0, 0.0, 0.0]]))[0] == pytest.approx(0.6)


@pytest.mark.parametrize("job, sql, keys", [CASES[0], CASES[4]], ids=["forest_probability_odd", "tree_shap_odd"])
def test_forest_jobs_on_odd_rows(spark, data_root, job, sql, keys):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd, keys, rel=1e-7, abs_=1e-9)
