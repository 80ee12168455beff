"""Stream the raw transaction log into the clean table and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens import schemas
from creditlens.operators import ingest
from creditlens.session import job, run_dir
from creditlens.sources.tables import table_path
from creditlens.streaming.common import file_stream, read_table, run_until_caught_up, write_batch

CLEAN_SCHEMA = ", ".join(
    f"`{f.name}` {f.dataType.simpleString()}" if f.name != "TransactionStartTime" else "`event_time` timestamp"
    for f in schemas.TRANSACTIONS.fields
)
QUARANTINE_SCHEMA = "TransactionId string, TransactionStartTime string, reason string"


def deduplicated_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Arriving rows, each TransactionId once however late its copy arrives, with parsed times."""
    stream = file_stream(spark, source, schemas.TRANSACTIONS, max_files_per_trigger)
    return ingest.with_parsed_time(stream.dropDuplicates(["TransactionId"]))


@job
def stream_ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Ingest the log as a stream; return the clean table once the stream has caught up.

    Re-running with the same ``out_dir`` resumes from its checkpoint: nothing
    already written is lost or written twice.
    """
    out = out_dir or run_dir(spark, "stream_ingest")
    clean_table, quarantine_table = f"{out}/transactions_clean", f"{out}/transactions_quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(ingest.clean_rows(batch), clean_table, batch_id)
        write_batch(ingest.quarantine_rows(batch), quarantine_table, batch_id)

    stream = deduplicated_stream(spark, source or table_path(data_dir, "transactions"), max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{out}/checkpoint", "stream_ingest_transactions")
    return read_table(spark, clean_table, CLEAN_SCHEMA)


def streamed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/transactions_quarantine", QUARANTINE_SCHEMA)
