"""Read the input tables with explicit schemas (no inference, no full-file scans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens import schemas
from creditlens.operators.records import typed_records

# Stands for an empty field while a CSV is parsed, so that quoted empty text stays text.
NO_TEXT = "\u0001"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_transactions(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """The transaction log with its raw columns.

    By default the raw table of ``data_dir``, exactly as stored. ``log`` names
    another source: a headed CSV export (a file or folder whose name ends in
    ``.csv`` or ``.csv.gz``) or a clean table written by ingest. Broken CSV
    records are left out here; ingest reports them.
    """
    if log is None:
        return spark.read.schema(schemas.TRANSACTIONS).parquet(table_path(data_dir, "transactions"))
    if log.rstrip("/").endswith((".csv", ".csv.gz")):
        return read_transactions_csv(spark, log)
    time = F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("TransactionStartTime")
    return spark.read.parquet(log).select(*[time if f.name == "TransactionStartTime" else f.name for f in schemas.TRANSACTIONS.fields])


def log_partitions(raw: DataFrame, rows_per_task: int = 200_000) -> int:
    """How many partitions a stored log is dealt to, so that a task's memory does not grow with the log; counting reads Parquet footers only."""
    return max(8, -(-raw.count() // rows_per_task))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a headed transaction CSV: every field as text, and ``record``, the raw text of those with a wrong number of fields.

    Text is kept exactly: quotes (doubled inside quoted text), commas,
    backslashes, line breaks and surrounding spaces. An empty field is null and
    ``""`` is empty text. As a quoted field may span lines, each file is read by
    one task; large exports should consist of many files.
    """
    fields = [T.StructField(f.name, T.StringType()) for f in schemas.TRANSACTIONS.fields]
    return (
        spark.read.schema(T.StructType([*fields, T.StructField("record", T.StringType())]))
        .options(header=True, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="record")
        .options(escape='"', nullValue=NO_TEXT, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sound records of a headed transaction CSV, typed like the raw table."""
    records = typed_records(read_csv_records(spark, path))
    return records.where("problem is null").select(*schemas.TRANSACTIONS.fieldNames())


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Any headed CSV with every column as text, exactly as written; empty fields are null."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SCORE_REQUESTS).parquet(table_path(data_dir, "score_requests"))


def read_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_REGISTRY).parquet(table_path(data_dir, "model_registry"))


def read_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FOREST_NODES).parquet(table_path(data_dir, "forest_nodes"))


def read_rfm_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.RFM_CENTROIDS).parquet(table_path(data_dir, "rfm_centroids"))
