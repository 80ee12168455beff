"""Validate, score, decide, explain and audit scoring requests with the champion forest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import decisions
from creditlens.operators.forest import CompiledForest, explain_forest, score_forests
from creditlens.operators.requests import distinct_requests, validate_requests
from creditlens.plans.models import load_champion
from creditlens.schemas import MODEL_FEATURES, REQUEST_FEATURES
from creditlens.session import job, run_dir, shared_base
from creditlens.sources.tables import read_score_requests

RESPONSE_COLUMNS = ["request_id", "is_high_risk", "probability", "threshold_used", "explanation"]
AUDIT_COLUMNS = [
    "request_id",
    "logged_at",
    *REQUEST_FEATURES,
    "threshold",
    "is_high_risk",
    "probability",
]


def validated(requests: DataFrame) -> DataFrame:
    return validate_requests(distinct_requests(requests))


@job
def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated(read_score_requests(spark, data_dir)).select(
        "request_id", "received_at", "valid", "failed_fields", *REQUEST_FEATURES, "threshold"
    )


def rejects(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("valid")).select("request_id", "received_at", "body", "failed_fields")


@job
def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(validated(read_score_requests(spark, data_dir)))


def scored_requests(checked: DataFrame, champion: CompiledForest, explain: bool = True) -> DataFrame:
    """Valid requests with probability, decision, contributions and the audit fields.

    Without ``explain`` the contributions are not computed and ``explanation`` is null.
    """
    valid = checked.where(F.col("valid")).select("request_id", *MODEL_FEATURES, "threshold")
    keys = ["request_id", "threshold"]
    if explain:
        explained = explain_forest(valid, champion, keys, MODEL_FEATURES, keep_features=True)
        explanation = decisions.explanation_map()
    else:
        explained = score_forests(valid, {champion.version: champion}, keys, MODEL_FEATURES, carry=MODEL_FEATURES)
        explanation = F.lit(None).cast("map<string,double>")
    return explained.select(
        "request_id",
        *REQUEST_FEATURES,
        "threshold",
        decisions.decide(F.col("probability"), F.col("threshold")).alias("is_high_risk"),
        F.col("probability").alias("raw_probability"),
        F.round("probability", 4).alias("probability"),
        F.col("threshold").alias("threshold_used"),
        explanation.alias("explanation"),
    )


def responses(scored: DataFrame) -> DataFrame:
    return scored.select(*RESPONSE_COLUMNS)


def audit_rows(scored: DataFrame) -> DataFrame:
    """Request-order audit columns; explanations are not logged."""
    return scored.withColumn("logged_at", F.current_timestamp()).select(*AUDIT_COLUMNS)


def default_audit_path(spark: SparkSession) -> str:
    return f"{shared_base(spark)}/creditlens/audit_log"


def write_audit(rows: DataFrame, path: str, audit_format: str = "parquet") -> None:
    """Append audit rows: Parquet by default, or headed CSV for tools that read text logs."""
    writer = rows.write.mode("append")
    if audit_format == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def run_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    audit_path: str | None = None,
    audit_format: str = "parquet",
    model_dir: str | None = None,
) -> tuple[str, str]:
    """Validate and score every request once; write rejects and responses, append audit rows.

    Returns (responses folder, audit partition of this run). The champion is
    compiled once before scoring. Scored rows are persisted so the responses
    and the audit rows come from one scoring pass; the audit rows of this run
    land in their own partition of the append-only audit table.
    """
    out = out_dir or run_dir(spark, "score_requests")
    audit = audit_path or default_audit_path(spark)
    run_id = out.rstrip("/").rsplit("/", 1)[-1]
    champion = load_champion(spark, model_dir or data_dir)
    checked = validated(read_score_requests(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects(checked).write.mode("overwrite").parquet(f"{out}/rejects")
        scored = scored_requests(checked, champion).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            responses(scored).write.mode("overwrite").parquet(f"{out}/responses")
            write_audit(audit_rows(scored), f"{audit}/run={run_id}", audit_format)
        finally:
            scored.unpersist()
    finally:
        checked.unpersist()
    return f"{out}/responses", f"{audit}/run={run_id}"


@job
def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    audit_path: str | None = None,
    audit_format: str = "parquet",
    model_dir: str | None = None,
) -> DataFrame:
    """Score a batch of requests (see :func:`run_scoring`) and return the responses.

    The champion comes from the registry in ``model_dir``: a folder that tuning
    or promotion wrote, or by default the data folder.
    """
    responses_path, _ = run_scoring(spark, data_dir, out_dir, audit_path, audit_format, model_dir)
    return spark.read.parquet(responses_path)


@job
def audit_trail(spark: SparkSession, data_dir: str, audit_path: str | None = None) -> DataFrame:
    """Run a scoring batch and return the audit rows it appended."""
    _, appended = run_scoring(spark, data_dir, audit_path=audit_path)
    return spark.read.parquet(appended)


def request_responses(spark: SparkSession, data_dir: str, explain: bool = True) -> DataFrame:
    """Responses computed without writing anything (for derived reports)."""
    champion = load_champion(spark, data_dir)
    return scored_requests(validated(read_score_requests(spark, data_dir)), champion, explain)


@job
def loan_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_responses(spark, data_dir, explain=False).select(
        "request_id", "is_high_risk", "probability", "threshold_used",
        decisions.loan_outcome(F.col("is_high_risk")).alias("outcome"),
    )


@job
def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.reason_codes(request_responses(spark, data_dir))


@job
def factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.factor_ranking(request_responses(spark, data_dir))
