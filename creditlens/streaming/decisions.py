"""Keep daily totals of scoring decisions current while requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.operators import decisions
from creditlens.operators.forest import CompiledForest, score_forests
from creditlens.operators.requests import validate_requests
from creditlens.plans.models import load_champion
from creditlens.schemas import MODEL_FEATURES
from creditlens.session import job, run_dir
from creditlens.sources.tables import table_path
from creditlens.streaming.common import file_stream, read_table, run_until_caught_up, write_batch

COUNTS = ["n_requests", "n_rejected", "n_denied", "n_granted"]
TOTALS_SCHEMA = "day date, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", probability_sum double"


def day_totals(requests: DataFrame, champion: CompiledForest) -> DataFrame:
    """Counts and probability sum per day of distinct requests, in one pass over them."""
    checked = validate_requests(requests)
    # Rejected requests pass through the forest too and are masked, which saves a second pass for their count.
    inputs = checked.select(F.to_date("received_at").alias("day"), "valid", "threshold", *MODEL_FEATURES)
    scored = score_forests(inputs, {champion.version: champion}, ["day", "valid", "threshold"], MODEL_FEATURES)
    denied = F.coalesce(decisions.decide(F.col("probability"), F.col("threshold")) == 1, F.lit(False))
    return scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(~F.col("valid")).alias("n_rejected"),
        F.count_if(F.col("valid") & denied).alias("n_denied"),
        F.count_if(F.col("valid") & ~denied).alias("n_granted"),
        F.sum(F.when(F.col("valid"), F.col("probability"))).alias("probability_sum"),
    )


def daily_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily table as it stands: the totals of all micro-batches so far, added up."""
    totals = read_table(spark, f"{out_dir}/day_totals", TOTALS_SCHEMA)
    summed = totals.groupBy("day").agg(*[F.sum(c).alias(c) for c in [*COUNTS, "probability_sum"]])
    valid = F.col("n_denied") + F.col("n_granted")
    return summed.select("day", *COUNTS, F.when(valid > 0, F.col("probability_sum") / valid).alias("mean_probability"))


@job
def stream_daily_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Count requests, rejections, denials and grants per day of arrival; return the daily table.

    Every micro-batch writes its own totals, a row per day it touches, so late
    requests count on their own day and a replayed batch replaces its totals.
    A request_id seen in any earlier batch is dropped. Re-running with the
    same ``out_dir`` resumes from the checkpoint.
    """
    out = out_dir or run_dir(spark, "stream_decisions")
    champion = load_champion(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(day_totals(batch, champion), f"{out}/day_totals", batch_id)

    stream = file_stream(
        spark, source or table_path(data_dir, "score_requests"), schemas.SCORE_REQUESTS, max_files_per_trigger
    ).dropDuplicates(["request_id"])
    run_until_caught_up(stream, handle, f"{out}/checkpoint", "stream_daily_decisions")
    return daily_decisions(spark, out)
