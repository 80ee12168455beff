"""Tune a risk model, promote it if it is better, and score with the champion that results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.evaluation import roc_auc
from creditlens.operators.forest import score_forests
from creditlens.plans.models import load_champion, load_forests
from creditlens.plans.scoring import scored_requests, validated
from creditlens.plans.training import LABEL, tune_risk_model
from creditlens.schemas import MODEL_FEATURES
from creditlens.session import job, run_dir
from creditlens.sources.tables import read_forest_nodes, read_model_registry, read_score_requests


def promote_if_better(spark: SparkSession, model_dir: str, test: DataFrame, out: str) -> DataFrame:
    """Compare the newest version in ``model_dir`` with its champion on labelled ``test`` rows.

    Writes to ``out`` the verdict and the registry as it stands after it, with
    the nodes: a folder later jobs can take as ``model_dir``. The newest version
    wins only with a strictly higher AUC, or where there is no champion.
    """
    registry = read_model_registry(spark, model_dir)
    new = registry.agg(F.max("model_version")).first()[0]
    champion = registry.where("alias = 'champion'").agg(F.max("model_version")).first()[0]
    forests = load_forests(spark, model_dir, sorted({new, champion} - {None}))
    scored = score_forests(test, forests, ["AccountId"], MODEL_FEATURES, carry=[LABEL])
    aucs = {r["model_version"]: r["auc"] for r in roc_auc(scored, "probability", LABEL, ["model_version"]).collect()}
    old_auc, new_auc = aucs.get(champion), aucs.get(new)
    promoted = champion is None or (old_auc is not None and new_auc is not None and new_auc > old_auc)
    if promoted:
        alias = F.when(F.col("model_version") == new, "champion").when(F.col("alias") != "champion", F.col("alias"))
        registry = registry.withColumn("alias", alias)
    registry.write.parquet(f"{out}/model_registry.parquet")
    read_forest_nodes(spark, model_dir).write.parquet(f"{out}/forest_nodes.parquet")
    verdict = spark.createDataFrame(
        [(champion, new, old_auc, new_auc, promoted)], "champion_version int, new_version int, champion_auc double, new_auc double, promoted boolean"
    )
    verdict.write.parquet(f"{out}/promotion")
    return verdict


@job
def release_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trials: int = 5, log: str | None = None
) -> DataFrame:
    """Tune, compare, promote, and score all requests from the written registry, without explanations.

    The model is tuned on the raw log of ``data_dir``, or on ``log``: a headed
    CSV export or a written clean table. ``out_dir`` must be new; afterwards it
    serves as ``model_dir`` for scoring jobs.
    """
    out = out_dir or run_dir(spark, "release")
    tune_risk_model(spark, data_dir, out_dir=f"{out}/tuning", trials=trials, log=log)
    test = spark.read.parquet(f"{out}/tuning/training_table").where("split = 'test'")
    promote_if_better(spark, f"{out}/tuning", test, out)
    champion = load_champion(spark, out)
    scored = scored_requests(validated(read_score_requests(spark, data_dir)), champion, explain=False)
    scored.select(
        "request_id", F.lit(champion.version).cast("int").alias("model_version"), "is_high_risk", "probability", "threshold_used", "explanation"
    ).write.parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")
