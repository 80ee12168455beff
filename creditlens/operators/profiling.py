"""Profile tables of a raw table: overview, moments, quantiles, histograms,
frequencies, missing values, correlations and outliers.

Every statistic is a distributed aggregate: wide single-pass ``agg`` calls
where possible, long-format ``groupBy`` where a result has one row per value,
and only tiny per-column tables (bounds, fences) are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.stats import (
    pearson,
    round_half_away,
    sample_excess_kurtosis,
    sample_skewness,
)
from creditlens.operators.quantiles import long_values, quantile_table


def _column_list(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _order int")


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of a numeric type, in stored order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, stored type, non-null count, row and column counts."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    )
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(per_column), F.col("_rows").alias("n_rows")).withColumn(
        "n_columns", F.lit(len(fields))
    )


def exact_mean(column: str) -> Column:
    """Mean from an exact decimal sum when every value fits one, else Spark's floating mean."""
    exact = F.col(column).try_cast("decimal(38,10)")
    n = F.count(column)
    return F.when(
        (F.count(exact) == n) & (n > 0), F.sum(exact).cast("double") / n
    ).otherwise(F.avg(F.col(column).cast("double")))


def numeric_summary(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, q1, median, q3, max of each column's non-null values.

    Two reads of the data: the quantile sketch pass also computes the
    moments, then the exact pass orders only the bracketed values.
    """
    spark = df.sparkSession
    moments = [
        F.count("value").alias("count"),
        exact_mean("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    table = quantile_table(long_values(df, columns), [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy, moments)
    return (
        _column_list(spark, columns)
        .join(table, "column", "left")
        .select(
            "column",
            F.coalesce(F.col("count"), F.lit(0)).alias("count"),
            "mean", "std", "min", "q1", "median", "q3", "max",
        )
    )


def numeric_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per column, ranked by skewness."""
    stats = df.agg(
        *[
            F.struct(
                F.count(c).alias("n"),
                F.skewness(F.col(c).cast("double")).alias("g1"),
                F.kurtosis(F.col(c).cast("double")).alias("g2"),
                F.var_pop(F.col(c).cast("double")).alias("m2"),
            ).alias(f"_s{i}")
            for i, c in enumerate(columns)
        ]
    )
    rows = stats.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_s{i}.*")) for i, c in enumerate(columns)]))
    )
    shaped = rows.select(
        "column",
        "n",
        sample_skewness(F.col("g1"), F.col("n"), F.col("m2")).alias("skew"),
        sample_excess_kurtosis(F.col("g2"), F.col("n"), F.col("m2")).alias("kurtosis"),
    )
    rank = Window.orderBy(F.desc_nulls_last("skew"), F.asc("column"))
    return shaped.withColumn("skew_rank", F.row_number().over(rank))


def shifted_log(values: DataFrame) -> DataFrame:
    """Replace each column's values x by ln(1 + x - min + 0.000001), so every value is positive."""
    low = values.groupBy("column").agg(F.min("value").alias("_m"))
    return values.join(F.broadcast(low), "column").select(
        "column", F.log(F.lit(1.0) + F.col("value") - F.col("_m") + F.lit(0.000001)).alias("value")
    )


def equal_width_histogram(values: DataFrame, bins: int = 50) -> DataFrame:
    """(column, bin, lower, upper, count) for bins 1..``bins`` between each column's min and max.

    A constant column is widened by 0.5 each side; the maximum falls in the
    last bin; empty bins are kept.
    """
    bounds = values.groupBy("column").agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    bounds = bounds.select(
        "column",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"),
    )
    binned = (
        values.join(F.broadcast(bounds), "column")
        .select(
            "column",
            F.least(
                F.lit(bins),
                F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))),
            ).cast("int").alias("bin"),
        )
        .groupBy("column", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = bounds.select("column", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(binned, ["column", "bin"], "left").select(
        "column",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, count) for every stored value of each column, null counted as its own value."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return (
        as_text.unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_values(frequencies: DataFrame, k: int = 20, buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent values of each column: count descending, then value (nulls last).

    Two levels, so no task ranks all distinct values of a column: the top k
    of each hash bucket of values, then the top k of those survivors (at most
    k x buckets rows per column).
    """
    order = [F.desc("count"), F.asc_nulls_last("value")]
    bucket = F.pmod(F.xxhash64("value"), F.lit(buckets))
    local = Window.partitionBy("column", "_bucket").orderBy(*order)
    survivors = (
        frequencies.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("column", "rank", "value", "count")


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with any null (or NaN, for doubles): count and percent of rows, 2 places."""
    fields = df.schema.fields

    def missing(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(f).alias(f"_x{i}") for i, f in enumerate(fields)])
    rows = counts.select(
        F.col("_rows"),
        F.inline(
            F.array(
                *[F.struct(F.lit(f.name).alias("column"), F.col(f"_x{i}").alias("missing_count")) for i, f in enumerate(fields)]
            )
        ),
    )
    return rows.where(F.col("missing_count") > 0).select(
        "column",
        "missing_count",
        round_half_away(F.lit(100.0) * F.col("missing_count") / F.col("_rows"), 2).alias("missing_pct"),
    )


# A decimal number as text: optional minus sign, digits, optional fraction and exponent.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
MISSING_TEXTS = ["", "N/A", "NaN"]


def text_profile(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Find the numeric columns of an all-text table; missing fields of every column, statistics of the numeric ones.

    A field is missing if it is null or one of ``MISSING_TEXTS``. A column is
    numeric if it has other fields and all of them spell numbers. One pass
    finds the numeric columns, whose statistics then follow ``numeric_summary``.
    """
    names = [f"c{i}" for i in range(len(df.columns))]  # headers may hold dots or differ only in case
    fields = df.toDF(*names).select(*[F.when(~F.col(c).isin(MISSING_TEXTS), F.col(c)).alias(c) for c in names])
    counts = fields.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.struct(F.count(c).alias("known"), F.count_if(F.col(c).rlike(NUMBER_TEXT)).alias("numbers")).alias(c) for c in names],
    ).first()
    found = [
        (name, header, i + 1, counts[name]["known"] == counts[name]["numbers"] > 0, counts["rows"] - counts[name]["known"], counts["rows"])
        for i, (name, header) in enumerate(zip(names, df.columns))
    ]
    schema = "name string, column string, position int, is_numeric boolean, missing_count bigint, n_rows bigint"
    columns = df.sparkSession.createDataFrame(found, schema).select(
        "name", "column", "position", "is_numeric", "missing_count",
        F.when(F.col("n_rows") > 0, round_half_away(F.lit(100.0) * F.col("missing_count") / F.col("n_rows"), 2)).alias("missing_pct"),
    )
    statistics = ["mean", "std", "min", "q1", "median", "q3", "max"]
    numeric = [name for name, _, _, is_numeric, *_ in found if is_numeric]
    if not numeric:
        return columns.drop("name").select("*", *[F.lit(None).cast("double").alias(s) for s in statistics])
    summary = numeric_summary(fields.select(*[F.col(c).cast("double").alias(c) for c in numeric]), numeric, accuracy)
    return columns.join(summary.select(F.col("column").alias("name"), *statistics), "name", "left").drop("name")


def iqr_fences(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quartiles, IQR, fences at 1.5 IQR and outlier counts; also median and whiskers for box plots."""
    spark = df.sparkSession
    quartiles = quantile_table(long_values(df, columns), [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy)
    fences = quartiles.select(
        "column",
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    ).select(
        "*",
        (F.col("q1") - F.lit(1.5) * F.col("iqr")).alias("lower"),
        (F.col("q3") + F.lit(1.5) * F.col("iqr")).alias("upper"),
    )
    values = long_values(df, columns)
    # One row per column: broadcast the fences to every value.
    flagged = values.join(F.broadcast(fences.select("column", "lower", "upper")), "column")
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    counts = flagged.groupBy("column").agg(
        F.count_if(outside).alias("n_outliers"),
        F.min(F.when(F.col("value") >= F.col("lower"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("upper"), F.col("value"))).alias("whisker_high"),
    )
    return (
        _column_list(spark, columns)
        .join(fences, "column", "left")
        .join(counts, "column", "left")
        .withColumn("n_outliers", F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint"))
        .orderBy("_order")
        .drop("_order")
    )


def outlier_rows(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """Every stored row whose ``column`` lies strictly outside its IQR fences."""
    fences = iqr_fences(df, [column], accuracy)
    lower = fences.select("lower").scalar()
    upper = fences.select("upper").scalar()
    c = F.col(column)
    return df.where((c < lower) | (c > upper))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns over rows where both are non-null (long form).

    One aggregate of co-moment sums per unordered pair; the mirror and the
    diagonal are filled in from them, so r(a, b) = r(b, a) exactly.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]

    def x(c: str) -> Column:
        return F.col(c).cast("double")

    sums = df.agg(
        *[
            expr
            for i, (a, b) in enumerate(pairs)
            for expr in (
                F.regr_sxy(x(b), x(a)).alias(f"_sxy{i}"),
                F.regr_sxx(x(b), x(a)).alias(f"_sxx{i}"),
                F.regr_syy(x(b), x(a)).alias(f"_syy{i}"),
            )
        ]
    )
    coefficients = []
    for i, (a, b) in enumerate(pairs):
        r = pearson(F.col(f"_sxy{i}"), F.col(f"_sxx{i}"), F.col(f"_syy{i}"))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        coefficients.append(r.alias(f"_r{i}"))
    entries = []
    for i, (a, b) in enumerate(pairs):
        entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"_r{i}").alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), F.col(f"_r{i}").alias("r")))
    return sums.select(*coefficients).select(F.inline(F.array(*entries)))


def top_correlations(matrix: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` strongest correlations between distinct columns, each unordered pair once."""
    pairs = matrix.where((F.col("column_a") < F.col("column_b")) & F.col("r").isNotNull()).withColumn(
        "abs_r", F.abs("r")
    )
    order = Window.orderBy(F.desc("abs_r"), F.asc("column_a"), F.asc("column_b"))
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("rank", "column_a", "column_b", "r", "abs_r")
    )


def preview(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The first ``k`` stored rows in ``key`` order, with their rank.

    ``orderBy().limit()`` plans a per-partition top-k, so no full sort.
    """
    top = df.orderBy(F.col(key).asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col(key).asc())).alias("rank"), *df.columns)


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact n and sketch quartiles (stored values, rank error at most n / accuracy) per column."""
    spark = df.sparkSession
    from creditlens.operators.quantiles import approx_quantiles

    q = approx_quantiles(long_values(df, columns), [0.25, 0.5, 0.75], accuracy)
    return (
        _column_list(spark, columns)
        .join(q, "column", "left")
        .select(
            "column",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    )
