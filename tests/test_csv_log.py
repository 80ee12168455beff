"""CSV logs with quoted text and broken records."""

import pytest

from creditlens import schemas
from creditlens.plans import features, profile

HEADER = ",".join(schemas.TRANSACTIONS.fieldNames())
# Made-up records: awkward text, empty against missing fields, and every kind of damage.
ROWS = {
    "T1": 'T1,B,A1,S,C,KES,254,P,PR,"say ""hi"", ok\\\né",CH1,10.5,10.5,2024-03-05T14:22:10Z,2,0',
    "T2": 'T2,B,A1,S,C,"",,P,PR, spaced ,CH1,-1.5E3,,2024-03-06 14:22:10+03:00,2,0',
    "T3": "T3,B,A1,S,C,KES,254,P,PR,x,CH1,125x,1,2024-03-05T14:22:10Z,2,0",
    "T4": "T4,B,A1,S,C,KES,254,P,PR,x,CH1,1,1,2024-03-05T14:22:10Z,2",
    "T5": "T5,B,A1,S,C,KES,254,P,PR,x,CH1,1,1,2024-03-05T14:22:10Z,2,0,more",
    "T6": "T6,B,A1,S,C,KES,254,P,PR,x,CH1,1,1,soon,2,0",
    "T7": "T7,B,A1,S,C,KES,254,P,PR,x,CH1,1,1,,2,0",
    "T8": "T8,B,A1,S,C,KES,254.5,P,PR,x,CH1,1,1,2024-03-05T14:22:10Z,2,0",
    "T9": "T9,B,A1,S,C,KES,254,P,PR,x,CH1,1d,1,2024-03-05T14:22:10Z,2,0",
}


@pytest.fixture()
def csv_log(tmp_path):
    path = tmp_path / "log.csv"
    path.write_text("\n".join([HEADER, *ROWS.values(), ROWS["T1"]]) + "\n", encoding="utf-8", newline="")
    return str(path)


def test_broken_records_are_held_back_with_their_text(spark, csv_log, out_dir):
    got = {r["TransactionId"]: r for r in features.import_csv_log(spark, csv_log, out_dir).collect()}
    assert {k: r["reason"] for k, r in got.items()} == {
        "T1": None, "T2": None, "T3": "bad_number", "T4": "malformed_record", "T5": "malformed_record",
        "T6": "unreadable_time", "T7": "missing_time", "T8": "bad_number", "T9": "bad_number",
    }
    assert got["T1"]["ProductCategory"] == 'say "hi", ok\\\né' and got["T1"]["Amount"] == 10.5
    assert (got["T2"]["CurrencyCode"], got["T2"]["CountryCode"], got["T2"]["ProductCategory"], got["T2"]["Amount"]) == ("", None, " spaced ", -1500.0)
    held_back = spark.read.parquet(f"{out_dir}/transactions_quarantine").collect()
    assert {r["TransactionId"]: r["record"] for r in held_back} == {k: ROWS[k] for k in ("T3", "T4", "T5", "T6", "T7", "T8", "T9")}
    assert all(r[c] is None for r in got.values() if r["reason"] for c in r.asDict() if c not in ("TransactionId", "reason"))


def test_copies_that_write_a_number_differently_count_once(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text("\n".join([HEADER, ROWS["T1"], ROWS["T1"].replace("10.5,", "10.50,")]) + "\n", encoding="utf-8", newline="")
    assert features.import_csv_log(spark, str(path), str(tmp_path / "out")).count() == 1


def test_features_and_profile_take_the_table_the_csv_or_the_clean_table(spark, small_dir, tmp_path):
    log, out = str(tmp_path / "export.csv"), str(tmp_path / "import")
    table = spark.read.parquet(f"{small_dir}/transactions.parquet")
    table.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(log)
    features.import_csv_log(spark, log, out)
    want = sorted(map(tuple, features.account_features(spark, small_dir).collect()))
    for source in (log, f"{out}/transactions_clean"):
        assert sorted(map(tuple, features.account_features(spark, small_dir, log=source).collect())) == want
    catalog = profile.profile_transactions(spark, small_dir, str(tmp_path / "profile"), log=f"{out}/transactions_clean")
    rows = {r["table"]: r["n_rows"] for r in catalog.collect()}
    assert rows["table_overview"] == len(schemas.TRANSACTIONS.fields) and rows["customer_summary"] >= len(want)
