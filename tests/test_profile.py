import pytest
from pyspark.sql import functions as F

from creditlens.operators import profiling as prof
from creditlens.operators.quantiles import exact_quantiles, long_values
from creditlens.plans import profile, profile_sql
from tests.compare import assert_same

CASES = [
    (profile.table_overview, profile_sql.TABLE_OVERVIEW_SQL, ["column"]),
    (profile.numeric_summary, profile_sql.NUMERIC_SUMMARY_SQL, ["column"]),
    (profile.numeric_shape, profile_sql.NUMERIC_SHAPE_SQL, ["column"]),
    (profile.value_histogram, profile_sql.VALUE_HISTOGRAM_SQL, ["column", "bin"]),
    (profile.log_value_histogram, profile_sql.LOG_VALUE_HISTOGRAM_SQL, ["column", "bin"]),
    (profile.category_frequencies, profile_sql.CATEGORY_FREQUENCIES_SQL, ["column", "value"]),
    (profile.top_category_values, profile_sql.TOP_CATEGORY_VALUES_SQL, ["column", "rank"]),
    (profile.missing_values, profile_sql.MISSING_VALUES_SQL, ["column"]),
    (profile.iqr_fences, profile_sql.IQR_FENCES_SQL, ["column"]),
    (profile.box_plot_summary, profile_sql.BOX_PLOT_SUMMARY_SQL, ["column"]),
    (profile.value_outliers, profile_sql.VALUE_OUTLIERS_SQL, ["TransactionId"]),
    (profile.correlation_matrix, profile_sql.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    (profile.top_correlations, profile_sql.TOP_CORRELATIONS_SQL, ["rank"]),
    (profile.transaction_preview, profile_sql.TRANSACTION_PREVIEW_SQL, ["rank"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_jobs_match_their_sql(spark, mid_dir, job, sql, keys):
    assert_same(job(spark, mid_dir), sql, mid_dir, keys, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("job, sql, keys", CASES[:4] + CASES[7:10], ids=[c[0].__name__ for c in CASES[:4] + CASES[7:10]])
def test_profile_jobs_on_odd_rows(spark, data_root, job, sql, keys):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd, keys, rel=1e-7, abs_=1e-9)


def test_statistics_small_case(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double")
    s = prof.numeric_summary(df, ["x"]).first()
    assert s["mean"] == 22 and abs(s["std"] - 43.617657) < 1e-6
    assert (s["q1"], s["median"], s["q3"]) == (2.0, 3.0, 4.0)
    shape = prof.numeric_shape(df, ["x"]).first()
    assert abs(shape["skew"] - 2.232396) < 1e-6 and abs(shape["kurtosis"] - 4.986866) < 1e-6
    f = prof.iqr_fences(df, ["x"]).first()
    assert (f["lower"], f["upper"], f["whisker_low"], f["whisker_high"], f["n_outliers"]) == (-1.0, 7.0, 1.0, 4.0, 1)
    hist = {r["bin"]: r["count"] for r in prof.equal_width_histogram(long_values(df, ["x"])).collect()}
    assert len(hist) == 50 and hist[50] == 1 and sum(hist.values()) == 5


def test_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, None), (5.0, None), (5.0, None)], "c double, e double")
    shape = {r["column"]: r for r in prof.numeric_shape(df, ["c", "e"]).collect()}
    assert shape["c"]["skew"] == 0.0 and shape["c"]["kurtosis"] == 0.0
    assert shape["e"]["n"] == 0 and shape["e"]["skew"] is None
    summary = {r["column"]: r for r in prof.numeric_summary(df, ["c", "e"]).collect()}
    assert summary["e"]["count"] == 0 and summary["e"]["q1"] is None
    hist = prof.equal_width_histogram(long_values(df, ["c"])).collect()
    assert sum(r["count"] for r in hist) == 4
    corr = prof.correlation_matrix(df, ["c", "e"]).collect()
    assert all(r["r"] is None for r in corr)


@pytest.mark.parametrize("accuracy", [50, 10000])
def test_exact_quantiles_do_not_depend_on_sketch_accuracy(spark, accuracy):
    values = spark.range(0, 5003).select(F.lit("x").alias("column"), ((F.col("id") * 7919) % 1013).cast("double").alias("value"))
    got = {r["p"]: r["quantile"] for r in exact_quantiles(values, [0.1, 0.25, 0.5, 0.75, 0.99], accuracy).collect()}
    data = sorted(((i * 7919) % 1013) for i in range(5003))

    def exact(p):
        pos = p * (len(data) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(data) - 1)
        return data[lo] + (data[hi] - data[lo]) * (pos - lo)

    for p, q in got.items():
        assert abs(q - exact(p)) < 1e-9


def test_approx_quartiles_rank_error(spark, mid_dir):
    got = {r["column"]: r for r in profile.approx_quartiles(spark, mid_dir).collect()}
    raw = spark.read.parquet(f"{mid_dir}/transactions.parquet")
    for column in ("Amount", "Value"):
        values = sorted(r[0] for r in raw.select(column).where(F.col(column).isNotNull()).collect())
        n = len(values)
        assert got[column]["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = got[column][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_exact_quantiles_narrow_wide_brackets(spark):
    values = spark.range(0, 20011).select(F.lit("x").alias("column"), ((F.col("id") * 7919) % 10007).cast("double").alias("value"))
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["p"]: r["quantile"] for r in exact_quantiles(values, probs, accuracy=100, max_bracket=50, grid=20).collect()}
    data = sorted(((i * 7919) % 10007) for i in range(20011))

    def exact(p):
        pos = p * (len(data) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(data) - 1)
        return data[lo] + (data[hi] - data[lo]) * (pos - lo)

    assert got == {p: pytest.approx(exact(p), abs=1e-9) for p in probs}
