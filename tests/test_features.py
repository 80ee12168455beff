from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from creditlens.functions.timeparse import parse_instant, utc_instant
from creditlens.operators.accounts import summarize_accounts
from creditlens.operators.rolling import trailing_window_features
from creditlens.plans import features, features_sql
from tests.compare import assert_same


def _utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


# Transactions made up for the test: ties, a row exactly 30 days old, one
# microsecond inside the window, null amounts and a row after as_of.
WINDOW_ROWS = [
    ("1", "A", _utc(2024, 1, 1), 100.0),
    ("2", "A", _utc(2024, 1, 11), -40.0),
    ("3", "A", _utc(2024, 1, 11), 10.0),
    ("4", "A", _utc(2024, 1, 31), 5.0),
    ("5", "A", _utc(2024, 3, 15, 12), None),
    ("6", "B", _utc(2024, 1, 1), 7.0),
    ("7", "B", _utc(2024, 1, 30, 23, 59, 59, 999999), 3.0),
    ("8", "C", _utc(2024, 4, 1, 6), None),
]


@pytest.fixture()
def window_rows(spark):
    return spark.createDataFrame(
        WINDOW_ROWS, "TransactionId string, AccountId string, event_time timestamp, Amount double"
    )


def test_trailing_window_edges(window_rows):
    got = {
        r["TransactionId"]: (r["spending_momentum_30d"], r["txn_velocity_30d"])
        for r in trailing_window_features(window_rows).collect()
    }
    assert got == {
        "1": (100.0, 1.0),
        "2": (60.0, 2.0),
        "3": (70.0, 3.0),
        "4": (-25.0, 3.0),
        "5": (None, 0.0),
        "6": (7.0, 1.0),
        "7": (10.0, 2.0),
        "8": (None, 0.0),
    }


@pytest.mark.parametrize("chunks", [1, 3, 30, 720])
def test_chunking_never_changes_the_result(window_rows, chunks):
    base = trailing_window_features(window_rows).collect()
    other = trailing_window_features(window_rows, chunks_per_window=chunks).collect()
    key = lambda r: r["TransactionId"]
    assert sorted(base, key=key) == sorted(other, key=key)


def test_account_summary_small_case(window_rows):
    rows = trailing_window_features(window_rows, exact_momentum_col="_momentum_exact")
    got = {r["AccountId"]: tuple(r)[1:] for r in summarize_accounts(rows, utc_instant("2024-04-01T00:00:00Z")).collect()}
    assert got["A"] == (5, 75.0, 18.75, 51.25, 3.0, 16)
    assert got["B"] == (2, 10.0, 5.0, 8.5, 2.0, 61)
    assert got["C"] == (1, 0.0, None, None, 0.0, -1)


def test_time_parsing(spark):
    texts = [
        ("2024-03-05T14:22:10Z", 1709648530000000),
        ("2024-03-05 17:22:10+03:00", 1709648530000000),
        ("2024-03-05T14:22:10", 1709648530000000),
        ("2024-03-05T14:22:10.123456Z", 1709648530123456),
        ("2024-03-05T14:22:10.5-01:00", 1709652130500000),
        ("05/03/2024 14:22:10", None),
        ("N/A", None),
        ("", None),
        ("2023-02-30T00:00:00Z", None),
        ("2024-03-05T14:22:10.1234567Z", None),
        (None, None),
    ]
    df = spark.createDataFrame(texts, "s string, want long")
    got = df.select("want", F.unix_micros(parse_instant(F.col("s"))).alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got)


@pytest.mark.parametrize(
    "job, sql, keys",
    [
        (features.ingest_transactions, features_sql.INGEST_TRANSACTIONS_SQL, ["TransactionId"]),
        (features.transaction_quarantine, features_sql.TRANSACTION_QUARANTINE_SQL, ["TransactionId"]),
        (features.transaction_features, features_sql.TRANSACTION_FEATURES_SQL, ["TransactionId"]),
        (features.account_features, features_sql.ACCOUNT_FEATURES_SQL, ["AccountId"]),
        (features.customer_summary, features_sql.CUSTOMER_SUMMARY_SQL, ["AccountId"]),
        (features.customer_id_summary, features_sql.CUSTOMER_ID_SUMMARY_SQL, ["CustomerId"]),
    ],
)
def test_feature_jobs_match_their_sql(spark, mid_dir, job, sql, keys):
    assert_same(job(spark, mid_dir), sql, mid_dir, keys)


def test_odd_rows_match_their_sql(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(features.account_features(spark, odd), features_sql.ACCOUNT_FEATURES_SQL, odd, ["AccountId"])
    assert_same(features.transaction_quarantine(spark, odd), features_sql.TRANSACTION_QUARANTINE_SQL, odd, ["TransactionId"])


def test_csv_export_reads_like_the_table(spark, small_dir, tmp_path):
    from creditlens.operators.ingest import clean_transactions as clean
    from creditlens.sources.tables import read_transactions, read_transactions_csv

    table = read_transactions(spark, small_dir)
    path = str(tmp_path / "export")
    (
        table.write.option("header", True)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    again = read_transactions_csv(spark, path)
    assert again.schema == table.schema
    assert sorted(map(tuple, clean(again).collect())) == sorted(map(tuple, clean(table).collect()))
