"""Clean the raw transaction log: one row per TransactionId, times as UTC instants.

Rows whose time is missing or unreadable are kept apart with a reason rather
than dropped, so the clean table and the quarantine together account for every
distinct TransactionId exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.functions.timeparse import parse_instant, time_problem

CLEAN_COLUMNS = [
    f.name if f.name != "TransactionStartTime" else "event_time" for f in schemas.TRANSACTIONS.fields
]
QUARANTINE_COLUMNS = ["TransactionId", "TransactionStartTime", "reason"]


def distinct_transactions(raw: DataFrame, columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Drop repeated deliveries: copies of a key are identical rows, so keeping one
    of each distinct row keeps one row per key.

    A hash aggregate on the whole row (one shuffle, pre-aggregated on the map
    side); grouping on the row avoids the sort-based ``first()`` aggregate that
    a key-only ``dropDuplicates`` plans for string columns. ``columns``
    (which must include the key) narrows the rows first, so a job that needs
    four columns shuffles four. With ``partitions`` rows are dealt out by key
    first: copies are few, so collecting whole rows before the shuffle would
    fill a task's memory and save nothing.
    """
    rows = raw.select(*columns) if columns else raw
    return (rows.repartition(partitions, "TransactionId") if partitions else rows).distinct()


def with_parsed_time(df: DataFrame, text_col: str = "TransactionStartTime") -> DataFrame:
    """Add ``event_time`` (UTC instant or null) and ``reason`` (null when the time is readable)."""
    parsed = parse_instant(F.col(text_col))
    return df.withColumn("event_time", parsed).withColumn(
        "reason", time_problem(F.col(text_col), F.col("event_time"))
    )


def staged_transactions(raw: DataFrame, columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Deduplicated rows with both the parsed time and the quarantine reason."""
    return with_parsed_time(distinct_transactions(raw, columns, partitions))


def clean_rows(staged: DataFrame) -> DataFrame:
    """The clean table: readable times only, every other column as stored."""
    keep = [c for c in CLEAN_COLUMNS if c in staged.columns]
    return staged.where(F.col("reason").isNull()).select(*keep)


def quarantine_rows(staged: DataFrame) -> DataFrame:
    """The quarantine: the stored time text and why it was held back."""
    return staged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def clean_transactions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw log -> clean table, lazily (no write); ``columns`` limits it to the raw columns a job needs."""
    return clean_rows(staged_transactions(raw, columns))


def quarantined_transactions(raw: DataFrame) -> DataFrame:
    """Raw log -> quarantine, lazily (no write)."""
    return quarantine_rows(staged_transactions(raw, ["TransactionId", "TransactionStartTime"]))
