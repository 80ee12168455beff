"""Reports on small hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from creditlens.plans import reports


def test_fraud_rates_pool_spellings(spark):
    columns = "TransactionId string, FraudResult int, Value double, ChannelId string, ProductCategory string"
    rows = [("a", 1, 5.0, "CH1", "AIRTIME"), ("a", 1, 5.0, "CH1", "AIRTIME"), ("b", 0, 2.0, "CH1", " airtime"), ("c", 1, None, "CH2", None), ("d", 0, 1.0, "CH1", "airtime")]
    got = reports.fraud_by_value(spark.createDataFrame(rows, columns), ["ChannelId", "ProductCategory"]).collect()
    table = {(r["column"], r["value"]): (r["n_transactions"], r["n_fraud"], round(r["fraud_rate"], 4), round(r["lift"], 4), r["fraud_value"]) for r in got}
    assert table == {
        ("ChannelId", "ch1"): (3, 1, 0.3333, 0.6667, 5.0),
        ("ChannelId", "ch2"): (1, 1, 1.0, 2.0, 0.0),
        ("ProductCategory", "airtime"): (3, 1, 0.3333, 0.6667, 5.0),
        ("ProductCategory", None): (1, 1, 1.0, 2.0, 0.0),
    }


def test_thresholds_count_equality_as_denied(spark):
    scored = spark.createDataFrame([(0.0, 0), (0.5, 1), (0.75, 0), (1.0, 1)], "probability double, is_high_risk int")
    got = {r["threshold"]: tuple(r)[1:] for r in reports.threshold_table(scored, steps=4).collect()}
    assert got == {
        0.0: (4, 0, 1.0, 1.0, 0.5),
        0.25: (3, 1, 1.0, 0.5, 2 / 3),
        0.5: (3, 1, 1.0, 0.5, 2 / 3),
        0.75: (2, 2, 0.5, 0.5, 0.5),
        1.0: (1, 3, 0.5, 0.0, 1.0),
    }


def test_drift_is_the_largest_gap_between_shares(spark):
    accounts = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    requests = spark.createDataFrame(
        [(dt.datetime(2025, 1, 5), 3.0), (dt.datetime(2025, 1, 9), 4.0), *[(dt.datetime(2025, 2, 1), float(v)) for v in (1, 2, 3, 4)]], "received_at timestamp, x double"
    )
    got = {(r["month"], r["feature"]): tuple(r)[2:] for r in reports.drift_table(requests, accounts, ["x"]).collect()}
    assert got == {(dt.date(2025, 1, 1), "x"): (2, 3.5, 2.5, 0.5), (dt.date(2025, 2, 1), "x"): (4, 2.5, 2.5, 0.0)}
    alone = reports.drift_table(requests, accounts.where(F.lit(False)), ["x"]).collect()
    assert {(r["account_mean"], r["drift"]) for r in alone} == {(None, None)}
