import math

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from creditlens.plans import training


@pytest.fixture(scope="module")
def prepared(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("prepared"))
    return training.prepare(spark, small_dir, out, starts=3)


def test_prepared_split_laws(prepared):
    rows = prepared.table.collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for label in (0, 1):
        k = sum(1 for r in rows if r["is_high_risk"] == label)
        t = sum(1 for r in test if r["is_high_risk"] == label)
        assert math.floor(len(test) * k / n) <= t <= math.ceil(len(test) * k / n)
    assert prepared.n_accounts - prepared.n_excluded == n
    assert prepared.table.columns == ["AccountId", "amount_mean", "avg_momentum", "max_velocity", "is_high_risk", "split"]


def test_fit_reload_and_auc(spark, prepared, tmp_path):
    model, auc = training.fit_and_evaluate(prepared, 20, 5, 1)
    assert auc is None or 0.0 <= auc <= 1.0
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    again = RandomForestClassificationModel.load(path)
    test = prepared.table.where(F.col("split") == "test")
    a = [r["p"] for r in training.positive_probability(model, test).orderBy("AccountId").collect()]
    b = [r["p"] for r in training.positive_probability(again, test).orderBy("AccountId").collect()]
    assert a == b


def test_saved_forest_as_node_table_scores_like_mllib(spark, prepared, tmp_path):
    from creditlens.operators.forest import compile_forests, score_forests
    from creditlens.schemas import MODEL_FEATURES

    model, _ = training.fit_and_evaluate(prepared, 10, 4, 1)
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    nodes = training.forest_nodes_of(spark, path, 99)
    forest = compile_forests(nodes, [99], MODEL_FEATURES)
    test = prepared.table
    mine = {r["AccountId"]: r["probability"] for r in score_forests(test, forest, ["AccountId"], MODEL_FEATURES).collect()}
    theirs = {r["AccountId"]: r["p"] for r in training.positive_probability(model, test).collect()}
    assert all(abs(mine[k] - theirs[k]) < 1e-9 for k in theirs)


def test_trials_repeat_under_seed():
    a = training.draw_trials(5, 42)
    assert a == training.draw_trials(5, 42)
    assert all(50 <= t <= 200 and 3 <= d <= 10 and 1 <= m <= 5 for t, d, m in a)


def test_tune_keeps_registers_and_explains_the_winner(spark, small_dir, tmp_path):
    out = str(tmp_path / "tune")
    trials = training.tune_risk_model(spark, small_dir, out_dir=out).orderBy("trial").collect()
    assert [t["trial"] for t in trials] == [1, 2, 3, 4, 5]
    assert [(t["n_trees"], t["max_depth"], t["min_leaf"]) for t in trials] == training.draw_trials(5, 42)
    best = [t for t in trials if t["is_best"]]
    assert len(best) == 1
    aucs = [t["auc"] if t["auc"] is not None else -1.0 for t in trials]
    assert aucs.index(max(aucs)) + 1 == best[0]["trial"]
    registry = spark.read.parquet(f"{out}/model_registry.parquet")
    newest = registry.orderBy(F.desc("model_version")).first()
    assert newest["alias"] == "challenger" and newest["n_trees"] == best[0]["n_trees"]
    nodes = spark.read.parquet(f"{out}/forest_nodes.parquet").where(F.col("model_version") == newest["model_version"])
    assert nodes.select("tree_id").distinct().count() == best[0]["n_trees"]
    importance = spark.read.parquet(f"{out}/global_importance").orderBy("rank").collect()
    assert [r["rank"] for r in importance] == [1, 2, 3]
