"""Past account features, daily decisions and CSV profiles against hand-worked or independently computed values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from creditlens.operators.history import account_history
from creditlens.plans import history, models, profile, scoring
from creditlens.plans.features import account_features
from creditlens.streaming.decisions import stream_daily_decisions


def test_history_counts_only_rows_before_each_instant(spark):
    jan, feb, mar = (dt.datetime(2024, m, 1) for m in (1, 2, 3))
    rows = [
        ("a", jan, 10.0, 10, 1.0),  # at the first instant itself: counts from the next one
        ("a", dt.datetime(2024, 2, 10), None, 10, 1.0),
        ("b", dt.datetime(2023, 12, 31), None, None, 0.0),
        ("c", mar, 5.0, 5, 1.0),  # at the last instant: never counts
    ]
    features = spark.createDataFrame(rows, "AccountId string, event_time timestamp, Amount double, m int, txn_velocity_30d double").select(
        "AccountId", "event_time", "Amount", F.col("m").cast("decimal(38,6)").alias("_momentum_exact"), "txn_velocity_30d"
    )
    instants = F.array(*[F.lit(t) for t in (jan, feb, mar)])
    got = {(r["as_of"], r["AccountId"]): tuple(r)[2:] for r in account_history(features, instants).collect()}
    assert got == {
        (feb, "a"): (1, 10.0, 10.0, 1.0, 31),
        (mar, "a"): (2, 10.0, 10.0, 1.0, 20),
        (jan, "b"): (1, None, None, 0.0, 1),
        (feb, "b"): (1, None, None, 0.0, 32),
        (mar, "b"): (1, None, None, 0.0, 61),
    }


def test_risk_history_keeps_accounts_and_masks_unknown_scores(spark, small_dir):
    table = history.risk_history(spark, small_dir).toPandas()
    assert len(table) == len(table.drop_duplicates(["as_of", "AccountId"])) > 0
    assert table["as_of"].nunique() == 18
    ordered = table.sort_values("as_of").groupby("AccountId")
    assert (ordered["txn_count"].diff().dropna() >= 0).all() and (ordered["max_velocity"].diff().dropna() >= 0).all()
    assert (table["recency_days"] >= 0).all()
    unknown = table[["amount_mean", "avg_momentum", "max_velocity"]].isna().any(axis=1)
    assert (table["probability"].isna() == unknown).all() and (table["is_high_risk"].isna() == unknown).all()
    # Accounts whose last transaction is before the last instant have their present-day features and score.
    last = table[table["as_of"] == table["as_of"].max()].set_index("AccountId")
    now = account_features(spark, small_dir).toPandas().set_index("AccountId")
    settled = now.index[now["recency_days"] >= 1].intersection(last.index)
    assert len(settled) and (last.loc[settled, "txn_count"] == now.loc[settled, "txn_count"]).all()
    scores = models.score_accounts(spark, small_dir).toPandas().set_index("AccountId")["probability"]
    both = settled.intersection(scores.index)
    assert len(both) and (last.loc[both, "probability"] - scores.loc[both]).abs().max() < 1e-12


def test_daily_decisions_equal_batch_decisions_across_batches(spark, small_dir, out_dir):
    raw = spark.read.parquet(f"{small_dir}/score_requests.parquet")
    source = f"{out_dir}/requests"
    # Three files, the last one repeating requests of the first.
    for remainder in (0, 1):
        raw.where(F.pmod("request_id", F.lit(2)) == remainder).coalesce(1).write.mode("append").parquet(source)
    run = lambda: stream_daily_decisions(spark, small_dir, f"{out_dir}/out", source, max_files_per_trigger=1)
    run()
    raw.where(F.pmod("request_id", F.lit(4)) == 0).coalesce(1).write.mode("append").parquet(source)
    got = {r["day"]: r for r in run().collect()}

    checked = scoring.validate_score_requests(spark, small_dir).toPandas()
    flags = scoring.loan_decisions(spark, small_dir).toPandas().set_index("request_id")
    checked["day"] = checked["received_at"].dt.date
    assert set(got) == set(checked["day"])
    for day, rows in checked.groupby("day"):
        scored = flags.loc[rows.loc[rows["valid"], "request_id"]]
        r = got[day]
        assert (r["n_requests"], r["n_rejected"]) == (len(rows), int((~rows["valid"]).sum()))
        assert (r["n_denied"], r["n_granted"]) == (int((scored["is_high_risk"] == 1).sum()), int((scored["is_high_risk"] == 0).sum()))
        assert r["mean_probability"] is None if scored.empty else math.isclose(r["mean_probability"], scored["probability"].mean(), abs_tol=6e-5)


def test_csv_profile_finds_numbers_and_gaps(spark, out_dir):
    path = f"{out_dir}/log.csv"
    with open(path, "w") as fh:
        fh.write('code,a.b,mixed,empty\n1,"x, ""y""",1,\n2,N/A,-2.5e1,N/A\n4,,z,NaN\n')
    got = {r["column"]: tuple(r)[1:] for r in profile.profile_csv(spark, path).collect()}
    nothing = (None,) * 7
    assert got["code"][:4] == (1, True, 0, 0.0)
    assert got["code"][4:] == (7 / 3, got["code"][5], 1.0, 1.5, 2.0, 3.0, 4.0) and math.isclose(got["code"][5], math.sqrt(7 / 3))
    assert got["a.b"] == (2, False, 2, 66.67, *nothing)
    assert got["mixed"] == (3, False, 0, 0.0, *nothing)
    assert got["empty"] == (4, False, 3, 100.0, *nothing)
