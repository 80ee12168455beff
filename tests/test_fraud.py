"""Ranking transactions by suspicion of fraud."""

from pyspark.sql import functions as F

from creditlens.plans import fraud


def test_later_fraud_marks_change_no_score(spark, mid_dir, tmp_path):
    log = spark.read.parquet(f"{mid_dir}/transactions.parquet")
    # Turn every mark round from October on, where all readable times are scored ones; the others stay as they are.
    later = F.col("TransactionStartTime").rlike("^(2024-1[012]|2025)") & ~F.col("TransactionStartTime").startswith("2024-10-01")
    log.withColumn("FraudResult", F.when(later, 1 - F.col("FraudResult")).otherwise(F.col("FraudResult"))).write.parquet(str(tmp_path / "turned/transactions.parquet"))
    a = fraud.flag_fraud(spark, mid_dir, str(tmp_path / "a"), n_trees=10).orderBy("fraud_rank").collect()
    b = fraud.flag_fraud(spark, str(tmp_path / "turned"), str(tmp_path / "b"), n_trees=10).orderBy("fraud_rank").collect()
    assert [r["fraud_rank"] for r in a] == list(range(1, len(a) + 1))
    assert a == sorted(a, key=lambda r: (-r["fraud_score"], r["TransactionId"]))
    assert [(r["TransactionId"], r["fraud_score"]) for r in a] == [(r["TransactionId"], r["fraud_score"]) for r in b]
    assert sum(r["FraudResult"] for r in b) > len(b) / 2 > sum(r["FraudResult"] for r in a)
    assert spark.read.parquet(str(tmp_path / "a/rates/ChannelId")).count() > 0


def test_without_known_fraud_all_scores_are_zero(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/transactions.parquet")
    log.withColumn("FraudResult", F.lit(0)).write.parquet(str(tmp_path / "clean/transactions.parquet"))
    rows = fraud.flag_fraud(spark, str(tmp_path / "clean"), str(tmp_path / "out")).orderBy("fraud_rank").collect()
    assert rows and all(r["fraud_score"] == 0 for r in rows) and [r["TransactionId"] for r in rows] == sorted(r["TransactionId"] for r in rows)


def test_the_training_matrix_is_computed_once(spark, small_dir, tmp_path, monkeypatch):
    fit, matrices, on_disk = fraud.RandomForestClassifier.fit, [], []

    def watched(forest, matrix):
        matrices.append(matrix)
        on_disk.append(matrix.storageLevel.useDisk)
        return fit(forest, matrix)

    monkeypatch.setattr(fraud.RandomForestClassifier, "fit", watched)
    fraud.flag_fraud(spark, small_dir, str(tmp_path / "out"), n_trees=2)
    assert on_disk == [True] and not matrices[0].storageLevel.useDisk  # given back afterwards
