"""Ingest the transaction log and derive transaction- and account-level features."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.timeparse import utc_instant
from creditlens.operators import ingest
from creditlens.operators.accounts import raw_activity_summary, summarize_accounts
from creditlens.operators.records import typed_records
from creditlens.operators.rolling import trailing_window_features
from creditlens.session import job, run_dir
from creditlens.sources.tables import log_partitions, read_csv_records, read_transactions

# Instant that recency is measured to.
AS_OF = "2025-01-01T00:00:00Z"
WINDOW_DAYS = 30


@job
def ingest_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, csv_path: str | None = None
) -> DataFrame:
    """Write the clean transaction table and the quarantine; return the clean table.

    The log is the table in ``data_dir``, or a headed CSV export at
    ``csv_path`` (see ``import_csv_log``). The deduplicated, parsed log is
    persisted once and both tables are written from it, so the raw log is read
    and shuffled a single time.
    """
    out = out_dir or run_dir(spark, "ingest")
    if csv_path:
        return import_csv_log(spark, csv_path, out).where("reason is null").drop("reason")
    raw = read_transactions(spark, data_dir)
    staged = ingest.staged_transactions(raw, partitions=log_partitions(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest.clean_rows(staged).write.mode("overwrite").parquet(f"{out}/transactions_clean")
        ingest.quarantine_rows(staged).write.mode("overwrite").parquet(f"{out}/transactions_quarantine")
    finally:
        staged.unpersist()
    return spark.read.parquet(f"{out}/transactions_clean")


@job
def import_csv_log(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Load a headed CSV log: sound rows into ``transactions_clean``, the others into ``transactions_quarantine``.

    Returns one row per distinct record: the clean columns and ``reason``. A row
    held back has its id and reason only; the quarantine also keeps its raw
    text. Reasons are ``malformed_record`` (wrong number of fields),
    ``bad_number``, and those of unreadable times. The clean table, or the CSV
    itself, can be given as ``log`` to training and profiling.
    """
    out = out_dir or run_dir(spark, "csv_import")
    records = ingest.with_parsed_time(typed_records(read_csv_records(spark, csv_path))).withColumn("reason", F.coalesce("problem", "reason"))
    # Sound rows are shuffled without their texts, which only the quarantine keeps.
    texts = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("TransactionStartTime", "record")}
    staged = records.drop("problem").withColumns(texts).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest.clean_rows(staged).write.mode("overwrite").parquet(f"{out}/transactions_clean")
        held_back = staged.where("reason is not null").select(*ingest.QUARANTINE_COLUMNS, "record")
        held_back.write.mode("overwrite").parquet(f"{out}/transactions_quarantine")
    finally:
        staged.unpersist()
    clean = spark.read.parquet(f"{out}/transactions_clean").withColumn("reason", F.lit(None).cast("string"))
    held_back = spark.read.parquet(f"{out}/transactions_quarantine").select("TransactionId", "reason")
    return clean.unionByName(held_back, allowMissingColumns=True)


@job
def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held back from the clean table, with 'missing_time' or 'unreadable_time'."""
    return ingest.quarantined_transactions(read_transactions(spark, data_dir))


# Raw columns the feature jobs read.
FEATURE_INPUT = ["TransactionId", "AccountId", "Amount", "TransactionStartTime"]


def clean_transactions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean table as a lazy DataFrame (nothing written); ``columns`` narrows the raw columns read."""
    return ingest.clean_transactions(read_transactions(spark, data_dir), columns)


def between(clean: DataFrame, since: str | None, until: str | None) -> DataFrame:
    """The rows with ``event_time`` from ``since`` to before ``until``; either may be open."""
    if since:
        clean = clean.where(F.col("event_time") >= utc_instant(since))
    return clean.where(F.col("event_time") < utc_instant(until)) if until else clean


def transaction_feature_rows(
    spark: SparkSession, data_dir: str, window_days: float = WINDOW_DAYS, exact: bool = False, log: str | None = None,
    since: str | None = None, until: str | None = None, partitions: int | None = None,
) -> DataFrame:
    """Clean rows with a known account, each with its trailing momentum and velocity.

    ``log`` is as in ``read_transactions``. With ``since`` and ``until`` only
    rows from the one instant to before the other exist, for the trailing
    windows too. ``partitions`` is the number of tasks the rows are dealt to.
    """
    raw = read_transactions(spark, data_dir, log).select(*FEATURE_INPUT).where(F.col("AccountId").isNotNull())
    clean = between(ingest.clean_rows(ingest.with_parsed_time(raw)), since, until)
    return trailing_window_features(
        clean,
        window_days=window_days,
        exact_momentum_col="_momentum_exact" if exact else None,
        dedupe=True,
        partitions=partitions,
    )


@job
def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day trailing spending momentum and transaction velocity of every clean transaction."""
    return transaction_feature_rows(spark, data_dir).select(
        "TransactionId",
        "AccountId",
        "event_time",
        "Amount",
        "spending_momentum_30d",
        "txn_velocity_30d",
    )


def account_table(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, window_days: float = WINDOW_DAYS, log: str | None = None,
    since: str | None = None, until: str | None = None,
) -> DataFrame:
    """One row per account with how much, how often and how recently it spends, over the rows from ``since`` to before ``until``."""
    rows = transaction_feature_rows(spark, data_dir, window_days=window_days, exact=True, log=log, since=since, until=until)
    return summarize_accounts(rows, as_of=utc_instant(as_of))


@job
def account_features(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    return account_table(spark, data_dir, log=log)


@job
def customer_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per-account summary of the raw log, repeated rows included."""
    return raw_activity_summary(read_transactions(spark, data_dir), "AccountId", utc_instant(as_of))


@job
def customer_id_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The same summary per customer, pooling all of a customer's accounts."""
    return raw_activity_summary(read_transactions(spark, data_dir), "CustomerId", utc_instant(as_of))
