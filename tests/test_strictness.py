"""Inputs that look almost right, models stored in another order, and heavily tied columns."""

import pytest
from pyspark.sql import functions as F

from creditlens.functions.timeparse import parse_instant
from creditlens.operators import quantiles
from creditlens.operators.forest import compile_forests, explain_forest, score_forests
from creditlens.operators.requests import validate_requests
from creditlens.operators.rfm import fit_partitions
from creditlens.plans.release import promote_if_better
from creditlens.plans.scoring import score_requests_batch
from creditlens.sources.tables import read_forest_nodes, read_model_registry
from creditlens.streaming.features import stream_account_features

GOOD = '{"amount_mean": 1, "max_velocity": 2, "avg_momentum": 3}'


@pytest.mark.parametrize(
    "body, failed",
    [
        (GOOD, []),
        (f"  {GOOD}\n", []),
        (GOOD[:-1] + ', "amount_mean": 5}', []),
        (GOOD + " xyz", ["body"]),
        (GOOD + GOOD, ["body"]),
        (GOOD + "," + GOOD, ["body"]),
        (GOOD.replace('"', "'"), ["body"]),
        ('{"note": "a\nb", ' + GOOD[1:], ["body"]),
        ("[" + GOOD + "]", ["body"]),
        ("null", ["body"]),
        ("", ["body"]),
        (None, ["body"]),
        (GOOD.replace("1", '"12.5\\n"'), ["amount_mean"]),
        (GOOD.replace("1", '"12.5"'), []),
    ],
)
def test_only_one_well_formed_object_is_valid(spark, body, failed):
    row = validate_requests(spark.createDataFrame([(1, body)], "request_id bigint, body string")).first()
    assert row["failed_fields"] == failed and row["valid"] == (not failed)


def test_a_trailing_line_break_makes_a_time_unreadable(spark):
    df = spark.createDataFrame([("2024-03-05T14:22:10",), ("2024-03-05T14:22:10\n",), ("2024-03-05T14:22:10Z\n",)], "t string")
    assert [r[0] for r in df.select(parse_instant(F.col("t")).isNotNull()).collect()] == [True, False, False]


def test_forests_read_features_in_their_own_order(spark):
    schema = "model_version int, tree_id int, node_id int, left_child int, right_child int, feature string, threshold double, neg_weight double, pos_weight double"
    nodes = spark.createDataFrame(
        [(1, 0, 0, 1, 2, "a", 5.0, 10.0, 10.0), (1, 0, 1, None, None, None, None, 9.0, 1.0), (1, 0, 2, None, None, None, None, 1.0, 9.0)], schema
    )
    nodes = nodes.union(nodes.withColumn("model_version", F.lit(2)))
    forests = compile_forests(nodes, [1], ["a", "b"]) | compile_forests(nodes, [2], ["b", "a"])
    rows = spark.createDataFrame([(1, 9.0, 0.0)], "id bigint, a double, b double")
    assert {r["model_version"]: r["probability"] for r in score_forests(rows, forests, ["id"], ["a", "b"]).collect()} == {1: 0.9, 2: 0.9}
    assert explain_forest(rows, forests[2], ["id"], ["a", "b"]).first()["phi_a"] == pytest.approx(0.4)


def test_a_promoted_model_is_the_one_that_scores(spark, small_dir, tmp_path):
    models, out = str(tmp_path / "models"), str(tmp_path / "out")
    registry, nodes = read_model_registry(spark, small_dir), read_forest_nodes(spark, small_dir)
    # A new version whose only tree repeats the label exactly; two older ones both claim to be champion.
    newest = registry.agg(F.max("model_version")).first()[0] + 1
    entry = registry.limit(1).withColumn("model_version", F.lit(newest)).withColumn("alias", F.lit("challenger"))
    registry.withColumn("alias", F.lit("champion")).union(entry).write.parquet(f"{models}/model_registry.parquet")
    tree = [(newest, 0, 0, 1, 2, "max_velocity", 3.0, 5.0, 5.0), (newest, 0, 1, None, None, None, None, 0.0, 5.0), (newest, 0, 2, None, None, None, None, 5.0, 0.0)]
    nodes.union(spark.createDataFrame(tree, nodes.schema)).write.parquet(f"{models}/forest_nodes.parquet")
    test = spark.createDataFrame([(str(i), float(i * 37 % 11), 0.0, float(i), int(i <= 3)) for i in range(8)], "AccountId string, amount_mean double, avg_momentum double, max_velocity double, is_high_risk int")
    verdict = promote_if_better(spark, models, test, out).first()
    assert verdict["promoted"] and verdict["new_auc"] == 1.0
    champions = read_model_registry(spark, out).where("alias = 'champion'").collect()
    assert [r["model_version"] for r in champions] == [newest]
    scored = score_requests_batch(spark, small_dir, out_dir=str(tmp_path / "run"), audit_path=str(tmp_path / "audit"), model_dir=out)
    assert {r["probability"] for r in scored.select("probability").distinct().collect()} == {0.0, 1.0}


def test_fitting_spreads_with_the_number_of_rows():
    assert fit_partitions(10) == 8 and fit_partitions(50_000_000) == 500


def test_quantiles_of_a_tied_column_with_tiny_brackets(spark):
    df = spark.range(4000).select((F.col("id") % 10 == 0).cast("double").alias("flag"), F.col("id").cast("double").alias("id"))
    values = quantiles.long_values(df, ["flag", "id"])
    got = {(r["column"], r["p"]): r["quantile"] for r in quantiles.exact_quantiles(values, [0.5, 0.95], max_bracket=20).collect()}
    assert got == {("flag", 0.5): 0.0, ("flag", 0.95): 1.0, ("id", 0.5): 1999.5, ("id", 0.95): pytest.approx(3799.05)}


def test_streamed_features_survive_batches_without_new_rows(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/transactions.parquet").limit(60)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    log.coalesce(1).write.parquet(source)
    first = {tuple(r) for r in stream_account_features(spark, small_dir, out_dir=out, source=source).collect()}
    assert first
    unreadable = log.limit(3).withColumn("TransactionId", F.concat("TransactionId", F.lit("x"))).withColumn("TransactionStartTime", F.lit("N/A"))
    for more in (log, unreadable, unreadable.withColumn("TransactionId", F.lit("y")).withColumn("AccountId", F.lit(None).cast("string"))):
        more.coalesce(1).write.mode("append").parquet(source)
        again = stream_account_features(spark, small_dir, out_dir=out, source=source)
        assert {tuple(r) for r in again.collect()} == first
