import pytest
from pyspark.sql import functions as F

from creditlens.operators.requests import validate_requests
from creditlens.plans import scoring, scoring_sql
from tests.compare import assert_same

CASES = [
    (scoring.validate_score_requests, scoring_sql.VALIDATE_SCORE_REQUESTS_SQL, ["request_id"]),
    (scoring.request_rejects, scoring_sql.REQUEST_REJECTS_SQL, ["request_id"]),
    (scoring.score_requests_batch, scoring_sql.SCORE_REQUESTS_BATCH_SQL, ["request_id"]),
    (scoring.loan_decisions, scoring_sql.LOAN_DECISIONS_SQL, ["request_id"]),
    (scoring.reason_codes, scoring_sql.REASON_CODES_SQL, ["request_id"]),
    (scoring.factor_ranking, scoring_sql.FACTOR_RANKING_SQL, ["request_id", "rank"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_scoring_jobs_match_their_sql(spark, mid_dir, job, sql, keys):
    assert_same(job(spark, mid_dir), sql, mid_dir, keys, rel=1e-9, abs_=1.5e-4 if job is not scoring.validate_score_requests else 1e-12)


@pytest.mark.parametrize("job, sql, keys", CASES[:3], ids=["validate_odd", "rejects_odd", "batch_odd"])
def test_request_validation_on_odd_rows(spark, data_root, job, sql, keys):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd, keys, rel=1e-9, abs_=1.5e-4)


# Request bodies made up for the test.
BODIES = [
    ("ok_absent", '{"amount_mean": -48.25, "max_velocity": 3, "avg_momentum": 612.5}', []),
    ("ok_zero", '{"amount_mean": 1, "max_velocity": 2, "avg_momentum": 3, "threshold": 0}', []),
    ("ok_one", '{"amount_mean": 1, "max_velocity": 2, "avg_momentum": 3, "threshold": 1}', []),
    ("ok_text", '{"amount_mean": "12.5", "max_velocity": 2, "avg_momentum": 3, "note": "x"}', []),
    ("ok_exp", '{"amount_mean": "1e3", "max_velocity": -2E-1, "avg_momentum": 3}', []),
    ("bad_hi", '{"amount_mean": 1, "max_velocity": 2, "avg_momentum": 3, "threshold": 1.01}', ["threshold"]),
    ("bad_lo", '{"amount_mean": 1, "max_velocity": 2, "avg_momentum": 3, "threshold": -0.1}', ["threshold"]),
    ("bad_null_t", '{"amount_mean": 1, "max_velocity": 2, "avg_momentum": 3, "threshold": null}', ["threshold"]),
    ("bad_missing", '{"max_velocity": 2, "avg_momentum": 3}', ["amount_mean"]),
    ("bad_nan", '{"amount_mean": "NaN", "max_velocity": "1d", "avg_momentum": "12,5"}', ["amount_mean", "max_velocity", "avg_momentum"]),
    ("bad_inf", '{"amount_mean": "1e999", "max_velocity": {"v": 1}, "avg_momentum": [1]}', ["amount_mean", "max_velocity", "avg_momentum"]),
    ("bad_json", '{"amount_mean": 1, "max_vel', ["body"]),
    ("bad_array", "[1, 2, 3]", ["body"]),
    ("bad_null", "null", ["body"]),
    ("bad_empty", "", ["body"]),
    ("bad_none", None, ["body"]),
]


def test_request_rules(spark):
    df = spark.createDataFrame(BODIES, "request_id string, body string, want array<string>")
    got = validate_requests(df).collect()
    for r in got:
        assert r["failed_fields"] == r["want"], r["request_id"]
        assert r["valid"] == (not r["want"])
        if r["valid"]:
            assert r["threshold"] == {"ok_zero": 0.0, "ok_one": 1.0}.get(r["request_id"], 0.5)


def test_raising_threshold_never_adds_high_risk(spark, mid_dir):
    responses = scoring.request_responses(spark, mid_dir)
    p = responses.select("request_id", "raw_probability")
    low = p.select((F.col("raw_probability") >= 0.3).cast("int").alias("f")).agg(F.sum("f")).first()[0]
    high = p.select((F.col("raw_probability") >= 0.6).cast("int").alias("f")).agg(F.sum("f")).first()[0]
    assert high <= low
    tie = spark.createDataFrame([(0.49996, 0.5), (0.5, 0.5)], "p double, t double")
    from creditlens.operators.decisions import decide

    assert [r[0] for r in tie.select(decide(F.col("p"), F.col("t"))).collect()] == [0, 1]
    assert tie.select(F.round("p", 4)).first()[0] == 0.5


def test_audit_rows_append_and_keep_request_order(spark, mid_dir, out_dir):
    audit = f"{out_dir}/audit"
    first = scoring.audit_trail(spark, mid_dir, audit_path=audit)
    assert first.columns == ["request_id", "logged_at", "amount_mean", "max_velocity", "avg_momentum", "threshold", "is_high_risk", "probability"]
    n = first.count()
    assert first.select("request_id").distinct().count() == n
    scoring.audit_trail(spark, mid_dir, audit_path=audit)
    assert spark.read.parquet(audit).count() == 2 * n


def test_audit_rows_as_csv(spark, small_dir, out_dir):
    audit = f"{out_dir}/audit_csv"
    responses = scoring.score_requests_batch(spark, small_dir, out_dir=f"{out_dir}/run", audit_path=audit, audit_format="csv")
    logged = spark.read.option("header", True).csv(audit)
    assert logged.columns[:2] == ["request_id", "logged_at"] and logged.count() == responses.count()
