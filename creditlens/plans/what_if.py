"""Past requests under another model, and what a denied applicant would have to change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.decisions import decide
from creditlens.operators.forest import score_forests
from creditlens.operators.what_if import nearest_grants
from creditlens.plans.models import load_champion, load_forests
from creditlens.plans.scoring import validated
from creditlens.schemas import MODEL_FEATURES
from creditlens.session import job, run_dir
from creditlens.sources.tables import read_model_registry, read_score_requests

REPLAY_SCHEMA = "request_id bigint, champion_probability double, challenger_probability double, threshold_used double, change string"


@job
def replay_challenger(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Decide all valid requests again under the challenger; return those whose decision would change.

    Every request is decided against its own threshold. How many were replayed,
    newly denied and newly granted is written to ``<out_dir>/counts``. Without a
    champion or a challenger nothing is replayed.
    """
    models, out = model_dir or data_dir, out_dir or run_dir(spark, "replay")
    aliases = read_model_registry(spark, models).where(F.col("alias").isin("champion", "challenger"))
    versions = {r["alias"]: r["v"] for r in aliases.groupBy("alias").agg(F.max("model_version").alias("v")).collect()}
    if len(versions) == 2:
        forests = load_forests(spark, models, sorted(set(versions.values())))
        scored = validated(read_score_requests(spark, data_dir)).where("valid").select("request_id", "threshold", *MODEL_FEATURES)
        for alias, version in versions.items():  # one pass over the requests; scores ride along
            keep = [c for c in scored.columns if c != "request_id"]
            scored = score_forests(scored, {version: forests[version]}, ["request_id"], MODEL_FEATURES, carry=keep)
            scored = scored.withColumnRenamed("probability", f"{alias}_probability").drop("model_version")
        old, new = (decide(F.col(f"{a}_probability"), F.col("threshold")) for a in ("champion", "challenger"))
        change = F.when(new > old, "newly denied").when(new < old, "newly granted")
        replayed = scored.select("request_id", "champion_probability", "challenger_probability", F.col("threshold").alias("threshold_used"), change.alias("change"))
    else:
        replayed = spark.createDataFrame([], REPLAY_SCHEMA)
    replayed.write.parquet(f"{out}/replayed")
    replayed = spark.read.parquet(f"{out}/replayed")
    counts = [F.count_if(F.col("change") == c).alias(c.replace(" ", "_")) for c in ("newly denied", "newly granted")]
    replayed.agg(F.count(F.lit(1)).alias("replayed"), *counts).write.parquet(f"{out}/counts")
    return replayed.where("change is not null")


@job
def denial_remedies(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """For every denied request and feature, where the nearest values begin that would get the loan granted.

    The other two features keep their values. ``boundary`` itself grants when
    the value has to fall; when it has to rise, only values above it do. Both
    columns are null where no value of that feature helps.
    """
    champion = load_champion(spark, model_dir or data_dir)
    valid = validated(read_score_requests(spark, data_dir)).where("valid")
    scored = score_forests(valid, {champion.version: champion}, ["request_id"], MODEL_FEATURES, carry=["threshold", *MODEL_FEATURES])
    denied = scored.where(decide(F.col("probability"), F.col("threshold")) == 1)
    return nearest_grants(denied, champion, "request_id", "threshold", MODEL_FEATURES)
