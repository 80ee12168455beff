"""Score accounts with the stored forests, compare them and explain their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.evaluation import roc_auc
from creditlens.operators.forest import CompiledForest, compile_forests, explain_forest, score_forests
from creditlens.plans.labeling import kept_for_training, materialized_accounts, split_labeled
from creditlens.schemas import MODEL_FEATURES
from creditlens.session import job, run_dir
from creditlens.sources.tables import read_forest_nodes, read_model_registry


def aliased_version(registry: DataFrame, alias: str) -> int:
    """The highest version carrying ``alias``."""
    v = registry.where(F.col("alias") == alias).agg(F.max("model_version")).first()[0]
    if v is None:
        raise ValueError(f"no model version carries the alias {alias!r}")
    return int(v)


def model_inputs(registry: DataFrame, version: int) -> list[str]:
    row = registry.where(F.col("model_version") == version).select("feature_order").first()
    return list(row[0]) if row and row[0] else list(MODEL_FEATURES)


def load_forests(spark: SparkSession, data_dir: str, versions: list[int]) -> dict[int, CompiledForest]:
    """The stored forests of ``versions``, each with its own feature order."""
    registry, nodes = read_model_registry(spark, data_dir), read_forest_nodes(spark, data_dir)
    by_order: dict[tuple[str, ...], list[int]] = {}
    for version in versions:
        by_order.setdefault(tuple(model_inputs(registry, version)), []).append(version)
    compiled: dict[int, CompiledForest] = {}
    for order, same in by_order.items():
        compiled |= compile_forests(nodes, same, list(order))
    return compiled


def load_champion(spark: SparkSession, data_dir: str) -> CompiledForest:
    """The champion forest, compiled once for a scoring job."""
    version = aliased_version(read_model_registry(spark, data_dir), "champion")
    return load_forests(spark, data_dir, [version])[version]


def scorable_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account features with all three model inputs known."""
    return kept_for_training(materialized_accounts(spark, data_dir))


@job
def score_accounts(spark: SparkSession, data_dir: str, threshold: float = 0.5, model_dir: str | None = None) -> DataFrame:
    champion = load_champion(spark, model_dir or data_dir)
    accounts = scorable_accounts(spark, data_dir)
    scored = score_forests(
        accounts, {champion.version: champion}, ["AccountId"], MODEL_FEATURES, carry=MODEL_FEATURES
    )
    return scored.select(
        "AccountId",
        *MODEL_FEATURES,
        "probability",
        (F.col("probability") >= F.lit(threshold)).cast("int").alias("is_high_risk"),
    )


@job
def forest_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = [r[0] for r in read_model_registry(spark, data_dir).select("model_version").distinct().collect()]
    forests = load_forests(spark, data_dir, sorted(versions))
    return score_forests(scorable_accounts(spark, data_dir), forests, ["AccountId"], MODEL_FEATURES)


def evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, labeled accounts of the stratified split (both parts)."""
    return split_labeled(spark, data_dir)


@job
def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = evaluation_rows(spark, data_dir)
    versions = [r[0] for r in read_model_registry(spark, data_dir).select("model_version").distinct().collect()]
    forests = load_forests(spark, data_dir, sorted(versions))
    scored = score_forests(rows, forests, ["AccountId"], MODEL_FEATURES, carry=["is_high_risk"])
    return roc_auc(scored, "probability", "is_high_risk", ["model_version"]).select(
        F.col("model_version").cast("int"), "n_rows", "n_positive", "auc"
    )


@job
def champion_challenger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Compare challenger and champion AUC on the same rows; promote only on a strictly higher AUC.

    Models are read from ``model_dir`` (by default the data folder). Writes the
    promotion decision and the registry with aliases as they stand after it,
    beside a copy of the nodes, so ``out_dir`` can be the next ``model_dir``.
    """
    models = model_dir or data_dir
    registry = read_model_registry(spark, models)
    champ = aliased_version(registry, "champion")
    chall = aliased_version(registry, "challenger")
    rows = evaluation_rows(spark, data_dir)
    forests = load_forests(spark, models, sorted({champ, chall}))
    scored = score_forests(rows, forests, ["AccountId"], MODEL_FEATURES, carry=["is_high_risk"])
    aucs = {r["model_version"]: r["auc"] for r in roc_auc(scored, "probability", "is_high_risk", ["model_version"]).collect()}
    a, b = aucs.get(champ), aucs.get(chall)
    promote = a is not None and b is not None and b > a
    decision = spark.createDataFrame(
        [(champ, chall, a, b, promote)],
        "champion_version int, challenger_version int, champion_auc double, challenger_auc double, promote boolean",
    )
    out = out_dir or run_dir(spark, "champion_challenger")
    decision.write.mode("overwrite").parquet(f"{out}/promotion")
    updated = registry
    if promote:
        updated = registry.withColumn(
            "alias",
            F.when(F.col("model_version") == chall, F.lit("champion"))
            .when(F.col("alias") == "champion", F.lit(None).cast("string"))
            .otherwise(F.col("alias")),
        )
    updated.write.mode("overwrite").parquet(f"{out}/model_registry.parquet")
    read_forest_nodes(spark, models).write.mode("overwrite").parquet(f"{out}/forest_nodes.parquet")
    return spark.read.parquet(f"{out}/promotion")


@job
def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    champion = load_champion(spark, data_dir)
    return explain_forest(scorable_accounts(spark, data_dir), champion, ["AccountId"], MODEL_FEATURES)


def feature_importance(explained: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Mean |phi| and mean phi per feature, ranked by mean |phi| (ties by name)."""
    long = explained.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"phi_{f}").alias("phi")) for f in features]))
    )
    per = long.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"), F.avg("phi").alias("mean_phi"))
    order = Window.orderBy(F.desc("mean_abs_phi"), F.asc("feature"))
    return per.withColumn("rank", F.row_number().over(order))


@job
def account_risk_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """One row per scorable account: spending features, proxy label, champion score and decision,
    the factor that moved its score most as readable text, and the loan outcome.

    The account table is read once; labels come from the newest stored
    labeler, scores and contributions from the champion forest, all carried
    through one scoring pass with no joins.
    """
    from creditlens.operators import decisions
    from creditlens.plans.labeling import labeled_accounts

    champion = load_champion(spark, data_dir)
    labeled = kept_for_training(labeled_accounts(spark, data_dir)).withColumnRenamed("is_high_risk", "proxy_label")
    carried = ["AccountId", "txn_count", "amount_sum", "recency_days", "proxy_label"]
    explained = explain_forest(labeled, champion, carried, MODEL_FEATURES, keep_features=True)
    flagged = explained.withColumn("explanation", decisions.explanation_map()).withColumn(
        "is_high_risk", decisions.decide(F.col("probability"), F.lit(threshold))
    )
    return flagged.select(
        *carried[:4],
        *MODEL_FEATURES,
        "proxy_label",
        "probability",
        "is_high_risk",
        *[c for i, c in enumerate(decisions.reason_columns()) if i != 1],
        decisions.loan_outcome(F.col("is_high_risk")).alias("outcome"),
    )


@job
def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_importance(tree_shap(spark, data_dir))
