"""Keep per-account features current while transactions stream in, late rows included.

State, all under the job's folder and written per micro-batch (exactly once):

- the clean rows, partitioned by micro-batch and by window-long stretch of the
  timeline, so that a batch over years of history still writes few files;
- per (account, chunk) partial aggregates of the rows in that chunk: row
  count, exact amount total and count, exact momentum total and count, the
  largest velocity and the latest time.

A micro-batch can only change the features of rows from its earliest new
row up to one window after its latest new row, account by account. Those
chunks are recomputed from the clean rows of that range plus one window of
context before it (read with partition pruning), and their partials replace
the stored ones. Each touched account's features are then the sum, max and
latest of its chunk partials. So a very active account costs, per batch, the
rows of the affected days rather than its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.timeparse import utc_instant, whole_days_between
from creditlens.operators import ingest
from creditlens.operators.rolling import chunk_of, exact_amount, trailing_window_features
from creditlens.plans.features import AS_OF, WINDOW_DAYS
from creditlens.session import job, run_dir
from creditlens.sources.tables import table_path
from creditlens.streaming.common import run_until_caught_up, table_exists, write_batch
from creditlens.streaming.ingest import deduplicated_stream

CHUNKS_PER_WINDOW = 30
FEATURE_SCHEMA = (
    "AccountId string, txn_count bigint, amount_sum double, amount_mean double, "
    "avg_momentum double, max_velocity double, recency_days bigint"
)


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the latest micro-batch."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r")


def chunk_partials(features: DataFrame, chunk: F.Column) -> DataFrame:
    """Per (account, chunk) partial aggregates of rows that carry their window features."""
    return (
        features.withColumn("_chunk", chunk)
        .groupBy("AccountId", "_chunk")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(exact_amount("Amount")).alias("amt_s"),
            F.count(exact_amount("Amount")).alias("amt_n"),
            F.sum("_momentum_exact").alias("mom_s"),
            F.count("_momentum_exact").alias("mom_n"),
            F.max("txn_velocity_30d").alias("max_vel"),
            F.max("event_time").alias("last_time"),
        )
    )


def account_rollup(partials: DataFrame, as_of: F.Column) -> DataFrame:
    """Account features from the chunk partials of each account."""
    agg = partials.groupBy("AccountId").agg(
        F.sum("rows").alias("txn_count"),
        F.sum("amt_s").alias("_amt_s"),
        F.sum("amt_n").alias("_amt_n"),
        F.sum("mom_s").alias("_mom_s"),
        F.sum("mom_n").alias("_mom_n"),
        F.max("max_vel").alias("_max_vel"),
        F.max("last_time").alias("_last"),
    )
    amount_sum = F.coalesce(F.col("_amt_s").cast("double"), F.lit(0.0))
    return agg.select(
        "AccountId",
        F.col("txn_count").cast("bigint").alias("txn_count"),
        amount_sum.alias("amount_sum"),
        F.when(F.col("_amt_n") > 0, amount_sum / F.col("_amt_n")).alias("amount_mean"),
        F.when(F.col("_mom_n") > 0, F.col("_mom_s").cast("double") / F.col("_mom_n")).alias("avg_momentum"),
        F.col("_max_vel").cast("double").alias("max_velocity"),
        whole_days_between(as_of, F.col("_last")).alias("recency_days"),
    )


def current_features(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of every account in a batch-partitioned feature table."""
    if not table_exists(table):
        return spark.createDataFrame([], FEATURE_SCHEMA)
    return latest(spark.read.parquet(table), ["AccountId"]).drop("batch_id")


@job
def stream_account_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = 1000,
    as_of: str = AS_OF,
    window_days: float = WINDOW_DAYS,
) -> DataFrame:
    """Stream the log and keep every account's features current; return them once caught up.

    Re-running with the same ``out_dir`` resumes from its checkpoint.
    """
    out = out_dir or run_dir(spark, "stream_features")
    clean_table = f"{out}/transactions_clean"
    state_table = f"{out}/chunk_state"
    feature_table = f"{out}/account_features"
    m = CHUNKS_PER_WINDOW

    def chunk(col: str = "event_time") -> F.Column:
        return chunk_of(F.col(col), window_days, m)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each folder holds one window's length of rows and is named by its first chunk.
        stretch = chunk() - F.pmod(chunk(), F.lit(m))
        fresh = ingest.clean_rows(batch).where(F.col("AccountId").isNotNull()).withColumn("_chunk", stretch)
        fresh.write.mode("overwrite").partitionBy("_chunk").parquet(f"{clean_table}/batch_id={batch_id}")
        # Per touched account: chunks whose rows may change, and the context they need.
        spans = (
            spark.read.schema(fresh.schema)  # a batch of repeats or unreadable rows leaves no file to infer it from
            .parquet(f"{clean_table}/batch_id={batch_id}")
            .groupBy("AccountId")
            .agg(F.min(chunk()).alias("first"), (F.max(chunk()) + F.lit(m)).alias("last"))
        )
        bounds = spans.agg(F.min("first"), F.max("last")).first()
        if bounds[0] is None:
            write_batch(spark.createDataFrame([], FEATURE_SCHEMA), feature_table, batch_id)
            return
        low, high = int(bounds[0]) - m, int(bounds[1])
        rows = (
            spark.read.parquet(clean_table)
            .where((F.col("batch_id") <= batch_id) & F.col("_chunk").between(low - m + 1, high))
            .select("TransactionId", "AccountId", "event_time", "Amount")
        )
        has_history = batch_id > 0  # in the first batch every row is new, so there is nothing to pick from
        if has_history:
            rows = rows.join(spans, "AccountId").where(chunk().between(F.col("first") - m, F.col("last")))
        windowed = trailing_window_features(
            rows, window_days=window_days, exact_momentum_col="_momentum_exact", chunks_per_window=m
        )
        affected = windowed.where(chunk().between(F.col("first"), F.col("last"))) if has_history else windowed
        write_batch(chunk_partials(affected, chunk()), state_table, batch_id)

        partials = spark.read.parquet(state_table).where(F.col("batch_id") <= batch_id)
        if has_history:
            partials = latest(partials.join(spans.select("AccountId"), "AccountId"), ["AccountId", "_chunk"])
        write_batch(account_rollup(partials, utc_instant(as_of)), feature_table, batch_id)

    stream = deduplicated_stream(spark, source or table_path(data_dir, "transactions"), max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{out}/checkpoint", "stream_account_features")
    return current_features(spark, feature_table)
