"""Profile the raw transaction log, as stored (repeated rows count each time)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.timeparse import utc_instant
from creditlens.operators import profiling as prof
from creditlens.operators.accounts import raw_activity_summary
from creditlens.operators.quantiles import long_values
from creditlens.plans.features import AS_OF
from creditlens.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from creditlens.session import job, run_dir
from creditlens.sources.tables import read_text_csv, read_transactions

# Columns whose spread, outliers and histograms the profile reports.
MONEY_COLUMNS = ["Amount", "Value"]


@job
def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_overview(read_transactions(spark, data_dir))


@job
def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_summary(read_transactions(spark, data_dir), NUMERIC_COLUMNS)


@job
def numeric_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_shape(read_transactions(spark, data_dir), NUMERIC_COLUMNS)


@job
def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    values = long_values(read_transactions(spark, data_dir), MONEY_COLUMNS)
    return prof.equal_width_histogram(values, 50)


@job
def log_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    values = long_values(read_transactions(spark, data_dir), MONEY_COLUMNS)
    return prof.equal_width_histogram(prof.shifted_log(values), 50)


@job
def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.category_frequencies(read_transactions(spark, data_dir), CATEGORICAL_COLUMNS)


@job
def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_values(category_frequencies(spark, data_dir), 20)


@job
def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_values(read_transactions(spark, data_dir))


@job
def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.iqr_fences(read_transactions(spark, data_dir), MONEY_COLUMNS).select(
        "column", "q1", "q3", "iqr", "lower", "upper", "n_outliers"
    )


@job
def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.iqr_fences(read_transactions(spark, data_dir), MONEY_COLUMNS).select(
        "column", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


@job
def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.outlier_rows(read_transactions(spark, data_dir), "Value")


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(read_transactions(spark, data_dir), NUMERIC_COLUMNS)


@job
def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_correlations(correlation_matrix(spark, data_dir), 20)


@job
def transaction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.preview(read_transactions(spark, data_dir), "TransactionId", 5)


@job
def approx_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    return prof.approx_quartiles(read_transactions(spark, data_dir), MONEY_COLUMNS, accuracy)


@job
def profile_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Profile a headed CSV export without a declared schema: numeric columns, missing fields and statistics."""
    return prof.text_profile(read_text_csv(spark, csv_path))


def profile_tables(raw: DataFrame, as_of: str = AS_OF) -> dict[str, DataFrame]:
    """Every profile table of one raw log, all computed from the same DataFrame."""
    numeric = [c for c in NUMERIC_COLUMNS if c in raw.columns]
    categorical = [c for c in CATEGORICAL_COLUMNS if c in raw.columns]
    money = [c for c in MONEY_COLUMNS if c in raw.columns]
    values = long_values(raw, money)
    frequencies = prof.category_frequencies(raw, categorical)
    fences = prof.iqr_fences(raw, money)
    matrix = prof.correlation_matrix(raw, numeric)
    key = "AccountId" if "AccountId" in raw.columns else "CustomerId"
    return {
        "table_overview": prof.table_overview(raw),
        "numeric_summary": prof.numeric_summary(raw, numeric),
        "numeric_shape": prof.numeric_shape(raw, numeric),
        "value_histogram": prof.equal_width_histogram(values, 50),
        "log_value_histogram": prof.equal_width_histogram(prof.shifted_log(values), 50),
        "category_frequencies": frequencies,
        "top_category_values": prof.top_values(frequencies, 20),
        "missing_values": prof.missing_values(raw),
        "iqr_fences": fences.select("column", "q1", "q3", "iqr", "lower", "upper", "n_outliers"),
        "box_plot_summary": fences.select("column", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"),
        "value_outliers": prof.outlier_rows(raw, "Value"),
        "correlation_matrix": matrix,
        "top_correlations": prof.top_correlations(matrix, 20),
        "transaction_preview": prof.preview(raw, "TransactionId", 5),
        "customer_summary": raw_activity_summary(raw, key, utc_instant(as_of)),
    }


@job
def profile_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, log: str | None = None
) -> DataFrame:
    """Write every profile table under ``out_dir`` and return their catalog: (table, path, n_rows).

    The raw log is read once and kept (memory, spilling to disk) while the
    tables are computed, instead of being re-read by each of them. ``log``
    names a CSV export or a written clean table to profile instead.
    """
    out = out_dir or run_dir(spark, "profile")
    raw = read_transactions(spark, data_dir, log).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for name, table in profile_tables(raw).items():
            path = f"{out}/{name}"
            table.write.mode("overwrite").parquet(path)
            rows.append((name, path))
    finally:
        raw.unpersist()
    catalog = spark.createDataFrame(rows, "table string, path string")
    counted = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
        for name, path in rows
    ]
    counts = counted[0]
    for c in counted[1:]:
        counts = counts.unionByName(c)
    return catalog.join(counts, "table")
