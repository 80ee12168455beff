"""Score scoring requests continuously with the champion forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens import schemas
from creditlens.operators.requests import validate_requests
from creditlens.plans.models import load_champion
from creditlens.plans.scoring import audit_rows, rejects, responses, scored_requests
from creditlens.session import job, run_dir
from creditlens.sources.tables import table_path
from creditlens.streaming.common import file_stream, read_table, run_until_caught_up, write_batch

RESPONSE_SCHEMA = (
    "request_id bigint, is_high_risk int, probability double, threshold_used double, "
    "explanation map<string,double>"
)


@job
def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Validate, score, decide, explain and audit arriving requests; return all responses so far.

    The champion is compiled once when the stream starts. A request_id seen
    before (in any earlier micro-batch) is dropped by the deduplicating state,
    and each batch's responses, rejects and audit rows are written to that
    batch's own partitions, so a restart from the checkpoint neither loses
    nor repeats any of them.
    """
    out = out_dir or run_dir(spark, "stream_scoring")
    champion = load_champion(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).cache()
        try:
            write_batch(rejects(checked), f"{out}/rejects", batch_id)
            scored = scored_requests(checked, champion).cache()
            try:
                write_batch(responses(scored), f"{out}/responses", batch_id)
                write_batch(audit_rows(scored), f"{out}/audit_log", batch_id)
            finally:
                scored.unpersist()
        finally:
            checked.unpersist()

    stream = file_stream(
        spark, source or table_path(data_dir, "score_requests"), schemas.SCORE_REQUESTS, max_files_per_trigger
    ).dropDuplicates(["request_id"])
    run_until_caught_up(stream, handle, f"{out}/checkpoint", "score_requests_stream")
    return read_table(spark, f"{out}/responses", RESPONSE_SCHEMA)
