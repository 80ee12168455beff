"""DuckDB statements of what the profile jobs return (the raw log as the view ``transactions``)."""

import re

from creditlens.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, TRANSACTIONS

MONEY = ["Amount", "Value"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TABLE_OVERVIEW_SQL = _union(
    [
        f"SELECT '{f.name}' AS column, CAST({i + 1} AS INTEGER) AS position, '{f.dataType.simpleString()}' AS data_type, "
        f"COUNT({f.name}) AS non_null, COUNT(*) AS n_rows, CAST({len(TRANSACTIONS.fields)} AS INTEGER) AS n_columns "
        f"FROM transactions"
        for i, f in enumerate(TRANSACTIONS.fields)
    ]
)

NUMERIC_SUMMARY_SQL = _union(
    [
        f"SELECT '{c}' AS column, COUNT({c}) AS count, AVG({c}::DOUBLE) AS mean, STDDEV_SAMP({c}::DOUBLE) AS std, "
        f"MIN({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median, "
        f"quantile_cont({c}::DOUBLE, 0.75) AS q3, MAX({c})::DOUBLE AS max FROM transactions"
        for c in NUMERIC_COLUMNS
    ]
)

NUMERIC_SHAPE_SQL = (
    "WITH s AS ("
    + _union(
        [
            f"SELECT '{c}' AS column, COUNT({c}) AS n, "
            f"CASE WHEN COUNT({c}) < 3 THEN NULL WHEN VAR_POP({c}::DOUBLE) = 0 THEN 0.0 ELSE SKEWNESS({c}::DOUBLE) END AS skew, "
            f"CASE WHEN COUNT({c}) < 4 THEN NULL WHEN VAR_POP({c}::DOUBLE) = 0 THEN 0.0 ELSE KURTOSIS({c}::DOUBLE) END AS kurtosis "
            f"FROM transactions"
            for c in NUMERIC_COLUMNS
        ]
    )
    + ") SELECT column, n, skew, kurtosis, "
    "CAST(ROW_NUMBER() OVER (ORDER BY skew DESC NULLS LAST, column) AS INTEGER) AS skew_rank FROM s"
)

_MONEY_VALUES = _union([f"SELECT '{c}' AS column, {c}::DOUBLE AS value FROM transactions WHERE {c} IS NOT NULL" for c in MONEY])


def _histogram(values: str) -> str:
    return f"""
WITH v AS ({values}),
b0 AS (SELECT column, MIN(value) AS lo0, MAX(value) AS hi0 FROM v GROUP BY column),
b AS (SELECT column, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                     CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
c AS (SELECT v.column, CAST(LEAST(50, 1 + FLOOR(50.0 * (value - lo) / (hi - lo))) AS INTEGER) AS bin, COUNT(*) AS n
      FROM v JOIN b USING (column) GROUP BY ALL),
g AS (SELECT column, lo, hi, CAST(generate_series AS INTEGER) AS bin FROM b, generate_series(1, 50))
SELECT g.column, g.bin, lo + (g.bin - 1) * ((hi - lo) / 50.0) AS lower, lo + g.bin * ((hi - lo) / 50.0) AS upper,
       COALESCE(c.n, 0) AS count
FROM g LEFT JOIN c ON g.column = c.column AND g.bin = c.bin
"""


VALUE_HISTOGRAM_SQL = _histogram(_MONEY_VALUES)

LOG_VALUE_HISTOGRAM_SQL = _histogram(
    f"WITH raw AS ({_MONEY_VALUES}), m AS (SELECT column, MIN(value) AS m FROM raw GROUP BY column) "
    "SELECT raw.column, LN(1 + raw.value - m.m + 0.000001) AS value FROM raw JOIN m USING (column)"
)

CATEGORY_FREQUENCIES_SQL = _union(
    [f"SELECT '{c}' AS column, CAST({c} AS VARCHAR) AS value, COUNT(*) AS count FROM transactions GROUP BY 2" for c in CATEGORICAL_COLUMNS]
)

TOP_CATEGORY_VALUES_SQL = f"""
WITH f AS ({CATEGORY_FREQUENCIES_SQL}),
r AS (SELECT column, CAST(ROW_NUMBER() OVER (PARTITION BY column ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
             value, count FROM f)
SELECT column, rank, value, count FROM r WHERE rank <= 20
"""

MISSING_VALUES_SQL = f"""
WITH m AS ({_union([
    f"SELECT '{f.name}' AS column, COUNT(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + ") AS missing_count, COUNT(*) AS n FROM transactions"
    for f in TRANSACTIONS.fields
])})
SELECT column, missing_count, ROUND(100.0 * missing_count / n, 2) AS missing_pct FROM m WHERE missing_count > 0
"""

_FENCES = f"""
q AS (SELECT column, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
o AS (SELECT v.column, COUNT(*) FILTER (WHERE value < lower OR value > upper) AS n_outliers,
             MIN(value) FILTER (WHERE value >= lower) AS whisker_low,
             MAX(value) FILTER (WHERE value <= upper) AS whisker_high
      FROM v JOIN f USING (column) GROUP BY v.column)
"""

IQR_FENCES_SQL = f"WITH v AS ({_MONEY_VALUES}), {_FENCES} SELECT column, q1, q3, iqr, lower, upper, n_outliers FROM f JOIN o USING (column)"

BOX_PLOT_SUMMARY_SQL = (
    f"WITH v AS ({_MONEY_VALUES}), {_FENCES} "
    "SELECT column, q1, median, q3, whisker_low, whisker_high, n_outliers FROM f JOIN o USING (column)"
)

VALUE_OUTLIERS_SQL = """
WITH f AS (SELECT quantile_cont(Value, 0.25) AS q1, quantile_cont(Value, 0.75) AS q3 FROM transactions)
SELECT t.* FROM transactions t, f
WHERE t.Value < f.q1 - 1.5 * (f.q3 - f.q1) OR t.Value > f.q3 + 1.5 * (f.q3 - f.q1)
"""

_PAIRS = [(a, b) for i, a in enumerate(NUMERIC_COLUMNS) for b in NUMERIC_COLUMNS[i:]]

CORRELATION_MATRIX_SQL = "WITH p AS (" + _union(
    [
        f"SELECT '{a}' AS a, '{b}' AS b, REGR_SXY({b}::DOUBLE, {a}::DOUBLE) AS sxy, "
        f"REGR_SXX({b}::DOUBLE, {a}::DOUBLE) AS sxx, REGR_SYY({b}::DOUBLE, {a}::DOUBLE) AS syy FROM transactions"
        for a, b in _PAIRS
    ]
) + """),
r AS (SELECT a, b, CASE WHEN sxx > 0 AND syy > 0
                        THEN CASE WHEN a = b THEN 1.0 ELSE GREATEST(-1.0, LEAST(1.0, sxy / SQRT(sxx * syy))) END
                   END AS r FROM p)
SELECT a AS column_a, b AS column_b, r FROM r
UNION ALL
SELECT b, a, r FROM r WHERE a <> b
"""

TOP_CORRELATIONS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL}),
p AS (SELECT column_a, column_b, r, ABS(r) AS abs_r FROM m WHERE column_a < column_b AND r IS NOT NULL),
k AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY abs_r DESC, column_a, column_b) AS INTEGER) AS rank, * FROM p)
SELECT rank, column_a, column_b, r, abs_r FROM k WHERE rank <= 20
"""

TRANSACTION_PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY TransactionId) AS INTEGER) AS rank, *
FROM (SELECT * FROM transactions ORDER BY TransactionId LIMIT 5)
"""


def _quote_column(sql: str) -> str:
    """``column`` is a keyword in DuckDB: quote it wherever it names the output column."""
    return re.sub(r"(?<![\w])column(?![\w])", '"column"', sql)


for _name in [n for n in list(globals()) if n.endswith("_SQL")]:
    globals()[_name] = _quote_column(globals()[_name])
