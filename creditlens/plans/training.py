"""Prepare labeled training data, train and tune the high-risk forest, register the winner."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import rfm
from creditlens.operators import split as splitting
from creditlens.operators.evaluation import roc_auc
from creditlens.operators.forest import compile_forests, explain_forest
from creditlens.plans.labeling import SEED, kept_for_training, materialized_accounts
from creditlens.plans.models import feature_importance
from creditlens.schemas import MODEL_FEATURES
from creditlens.session import job, run_dir
from creditlens.sources.tables import read_forest_nodes, read_model_registry

LABEL = "is_high_risk"
# Deepest tree MLlib grows; stands in for "no depth limit".
UNLIMITED_DEPTH = 30


@dataclass
class Prepared:
    table: DataFrame  # AccountId, features, is_high_risk, split
    n_accounts: int
    n_excluded: int
    labeler: rfm.RiskLabeler
    out: str


def prepare(spark: SparkSession, data_dir: str, out: str, seed: int = SEED, starts: int = 10, log: str | None = None) -> Prepared:
    """Fit the labeler, label and split the accounts; write the labeler, counts and training table.

    The accounts come from the raw log of ``data_dir``, or from ``log``: a CSV export or a written clean table.
    """
    accounts = materialized_accounts(spark, data_dir, log)
    labeler = rfm.fit_risk_labeler(accounts, k=3, starts=starts, seed=seed)
    labeler.save(spark, f"{out}/labeler")
    kept = kept_for_training(labeler.assign(accounts))
    split = splitting.stratified_split(kept, "AccountId", LABEL, seed=seed).select(
        "AccountId", *MODEL_FEATURES, F.col(LABEL).cast("int").alias(LABEL), "split"
    )
    split.write.mode("overwrite").parquet(f"{out}/training_table")
    table = spark.read.parquet(f"{out}/training_table")
    n_accounts = accounts.count()
    n_kept = table.count()
    spark.createDataFrame(
        [(n_accounts, n_accounts - n_kept)], "n_accounts bigint, n_excluded bigint"
    ).write.mode("overwrite").parquet(f"{out}/exclusions")
    return Prepared(table, n_accounts, n_accounts - n_kept, labeler, out)


@job
def prepare_training_data(spark: SparkSession, data_dir: str, out_dir: str | None = None, log: str | None = None) -> DataFrame:
    """Labeled, stratified 80/20 training table of accounts (labeler and exclusions written alongside)."""
    return prepare(spark, data_dir, out_dir or run_dir(spark, "training_data"), log=log).table


def weighted(train: DataFrame) -> DataFrame:
    """Add ``weight`` = n / (2 n_class): both classes weigh the same in total."""
    weights = splitting.class_weights(train, LABEL)
    return train.join(F.broadcast(weights.select(LABEL, "weight")), LABEL)


def forest_estimator(n_trees: int, max_depth: int, min_leaf: int, seed: int = SEED) -> RandomForestClassifier:
    """Gini forest with bootstrap, one candidate feature per split, weighted classes.

    Deep trees over many rows keep each row's current node cached between
    levels and checkpoint that cache every 10 levels (to the session's
    checkpoint folder), so lineage stays short and a lost executor does not
    replay every level.
    """
    return RandomForestClassifier(
        cacheNodeIds=True,
        checkpointInterval=10,
        featuresCol="features",
        labelCol=LABEL,
        weightCol="weight",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="1",
        maxBins=64,
        seed=seed,
    )


def model_matrix(df: DataFrame, rows: int) -> DataFrame:
    """Features as a vector, in a layout that depends only on the number of rows, so seeded fits repeat whatever the input partitioning."""
    assembled = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(df)
    return assembled.repartition(rfm.fit_partitions(rows), "AccountId").sortWithinPartitions("AccountId")


def positive_probability(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    scored = model.transform(VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(df))
    return scored.withColumn("p", vector_to_array("probability")[1])


def fit_and_evaluate(prepared: Prepared, n_trees: int, max_depth: int, min_leaf: int, seed: int = SEED):
    rows = prepared.n_accounts - prepared.n_excluded
    train = model_matrix(weighted(prepared.table.where(F.col("split") == "train")), rows)
    model = forest_estimator(n_trees, max_depth, min_leaf, seed).fit(train)
    test = prepared.table.where(F.col("split") == "test")
    auc = roc_auc(positive_probability(model, test), "p", LABEL).first()["auc"]
    return model, auc


@job
def train_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_trees: int = 100,
    max_depth: int = UNLIMITED_DEPTH,
    min_leaf: int = 1,
    log: str | None = None,
) -> DataFrame:
    """Train on the train part, score the test part, save labeler and forest, return the metrics row."""
    out = out_dir or run_dir(spark, "train")
    prepared = prepare(spark, data_dir, out, log=log)
    model, auc = fit_and_evaluate(prepared, n_trees, max_depth, min_leaf)
    model.write().overwrite().save(f"{out}/forest")
    counts = {r["split"]: r["count"] for r in prepared.table.groupBy("split").count().collect()}
    metrics = spark.createDataFrame(
        [(prepared.n_accounts, prepared.n_excluded, counts.get("train", 0), counts.get("test", 0), auc)],
        "n_accounts bigint, n_excluded bigint, n_train bigint, n_test bigint, auc double",
    )
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def forest_nodes_of(spark: SparkSession, model_path: str, version: int, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """A saved MLlib forest as a node table (version, tree, node, children, split, class weights)."""
    data = spark.read.parquet(f"{model_path}/data")
    n = F.col("nodeData")
    inner = n["leftChild"] >= 0
    names = F.array(*[F.lit(f) for f in features])
    return data.select(
        F.lit(int(version)).alias("model_version"),
        F.col("treeID").cast("int").alias("tree_id"),
        n["id"].cast("int").alias("node_id"),
        F.when(inner, n["leftChild"]).cast("int").alias("left_child"),
        F.when(inner, n["rightChild"]).cast("int").alias("right_child"),
        F.when(inner, F.element_at(names, n["split"]["featureIndex"] + 1)).alias("feature"),
        F.when(inner, n["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
        n["impurityStats"][0].alias("neg_weight"),
        n["impurityStats"][1].alias("pos_weight"),
    )


def draw_trials(n: int = 5, seed: int = SEED) -> list[tuple[int, int, int]]:
    """(n_trees, max_depth, min_leaf) drawn uniformly from [50, 200], [3, 10] and [1, 5]."""
    rng = random.Random(seed)
    return [(rng.randint(50, 200), rng.randint(3, 10), rng.randint(1, 5)) for _ in range(n)]


@job
def tune_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trials: int = 5, seed: int = SEED, log: str | None = None
) -> DataFrame:
    """Random search on one prepared split; keep, register and explain the best forest.

    Trials are fitted concurrently from a thread pool (Spark schedules their
    jobs side by side). The winner itself is saved, not refitted, and added to
    a copy of the registry as a new version with the 'challenger' alias, with
    its nodes appended to a copy of the node table.
    """
    out = out_dir or run_dir(spark, "tune")
    prepared = prepare(spark, data_dir, out, seed=seed, log=log)
    params = draw_trials(trials, seed)
    with ThreadPoolExecutor(max_workers=min(trials, 4)) as pool:
        results = list(pool.map(lambda p: fit_and_evaluate(prepared, *p, seed=seed), params))
    aucs = [auc for _, auc in results]
    best = min(range(trials), key=lambda i: (-(aucs[i] if aucs[i] is not None else -1.0), i))
    rows = [(i + 1, *params[i], aucs[i], i == best) for i in range(trials)]
    table = spark.createDataFrame(
        rows, "trial int, n_trees int, max_depth int, min_leaf int, auc double, is_best boolean"
    )
    table.write.mode("overwrite").parquet(f"{out}/trials")

    winner = results[best][0]
    winner.write().overwrite().save(f"{out}/forest")
    registry = read_model_registry(spark, data_dir)
    version = (registry.agg(F.max("model_version")).first()[0] or 0) + 1
    n_trees, max_depth, min_leaf = params[best]
    entry = spark.createDataFrame(
        [(version, datetime.now(timezone.utc), "challenger", n_trees, max_depth, min_leaf, list(MODEL_FEATURES))],
        registry.schema,
    )
    registry.unionByName(entry).write.mode("overwrite").parquet(f"{out}/model_registry.parquet")
    nodes = forest_nodes_of(spark, f"{out}/forest", version)
    read_forest_nodes(spark, data_dir).unionByName(nodes).write.mode("overwrite").parquet(f"{out}/forest_nodes.parquet")

    forest = compile_forests(nodes, [version], MODEL_FEATURES)[version]
    test = prepared.table.where(F.col("split") == "test")
    explained = explain_forest(test, forest, ["AccountId"], MODEL_FEATURES, keep_features=True)
    explained.write.mode("overwrite").parquet(f"{out}/holdout_explanation")
    explained = spark.read.parquet(f"{out}/holdout_explanation")
    feature_importance(explained).write.mode("overwrite").parquet(f"{out}/global_importance")
    return spark.read.parquet(f"{out}/trials")


@job
def holdout_explanation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune a model and return, for every holdout account and feature, its value beside its contribution."""
    out = out_dir or run_dir(spark, "tune")
    tune_risk_model(spark, data_dir, out_dir=out)
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col(f"phi_{f}").alias("contribution")) for f in MODEL_FEATURES]
    )
    return (
        spark.read.parquet(f"{out}/holdout_explanation")
        .select("AccountId", "base_value", "probability", F.inline(pairs))
        .select("AccountId", "feature", "value", "contribution", "base_value", "probability")
    )
