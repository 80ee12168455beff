"""Exact and approximate quantiles that never gather a column into one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer. Exact quantiles here take two passes instead: an approximate sketch
(``percentile_approx``) brackets each wanted rank in a narrow value range, then
only the values inside the brackets are counted and ordered, and values below a
bracket are just counted. The sketch's rank error bounds the bracket width, so
the exact pass sorts about 4 n / accuracy values per quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) rows of the non-null values of ``columns``, as doubles."""
    return (
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot([], list(columns), "column", "value")
        .where(F.col("value").isNotNull())
    )


def approx_quantiles(
    values: DataFrame, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """(column, n, q) with ``q`` an array of stored values whose ranks are within n / accuracy of p n."""
    return values.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("q"),
    )


def exact_quantiles(
    values: DataFrame,
    probs: Sequence[float],
    accuracy: int = 10000,
    extra: Sequence = (),
    max_bracket: int = 2_000_000,
    grid: int = 200,
) -> DataFrame:
    """(column, p, quantile, *extra): linear-interpolation quantiles of each column's values.

    The p-quantile lies at 0-based position p (n - 1) of the sorted values,
    between its two neighbours in proportion. ``values`` has columns
    ``column`` and ``value`` (non-null doubles). ``extra`` aggregate
    expressions over ``value`` ride along in the sketch pass, so other
    per-column statistics cost no further read of the data.

    A bracket holds at most about 8 n / accuracy distinct values (ties at its
    ends collapse when values are counted). When that could exceed
    ``max_bracket``, brackets are narrowed first: each wide one is sketched
    again on a ``grid`` of fractions, keeping the two grid points around the
    wanted ranks, until every bracket is small.
    """
    probs = [float(p) for p in probs]
    margin = 3.0 / accuracy
    edges = sorted({min(1.0, max(0.0, p + s * margin)) for p in probs for s in (-1, 1)})
    sketch = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", edges, accuracy).alias("edges"),
        *extra,
    )
    extra_names = [c for c in sketch.columns if c not in ("column", "n", "edges")]
    pos = {e: i for i, e in enumerate(edges)}
    # With few values the margin is narrower than the two ranks a quantile lies between.
    few = F.col("n") * margin < 2
    wanted = F.array(
        *[
            F.struct(
                F.lit(p).alias("p"),
                F.when(few, float("-inf")).otherwise(F.col("edges")[pos[min(1.0, max(0.0, p - margin))]]).alias("lo"),
                F.when(few, float("inf")).otherwise(F.col("edges")[pos[min(1.0, max(0.0, p + margin))]]).alias("hi"),
            )
            for p in probs
        ]
    )
    planned = (
        sketch.select("column", "n", *extra_names, F.inline(wanted))
        .withColumn("pos", F.col("p") * (F.col("n") - 1))
        .withColumn("r_lo", F.floor("pos"))
        .withColumn("r_hi", F.ceil("pos"))
    )
    # The sketch pass runs here; its result is one small row per column and
    # probability, kept on the driver so later passes do not redo it.
    spark = values.sparkSession
    rows = [r.asDict() for r in planned.collect()]
    if any(r["n"] * 8 > max_bracket * accuracy for r in rows):
        rows = _narrow(values, rows, planned.schema, max_bracket, grid, accuracy)
    targets = spark.createDataFrame(rows, planned.schema) if rows else planned

    # One row per column and probability: a small table, broadcast to the values.
    joined = values.join(F.broadcast(targets.select("column", "p", "lo", "hi")), "column")
    below = joined.groupBy("column", "p").agg(
        F.count_if(F.col("value") < F.col("lo")).alias("below"),
        F.count_if(F.col("value").between(F.col("lo"), F.col("hi"))).alias("inside"),
    )
    inside = (
        joined.where(F.col("value").between(F.col("lo"), F.col("hi")))
        .groupBy("column", "p", "value")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    order = Window.partitionBy("column", "p").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        inside.join(below, ["column", "p"])
        .withColumn("cum", F.col("below") + F.sum("k").over(order))
        .join(F.broadcast(targets.select("column", "p", "r_lo", "r_hi")), ["column", "p"])
        .groupBy("column", "p")
        .agg(
            F.min(F.when(F.col("cum") > F.col("r_lo"), F.col("value"))).alias("x_lo"),
            F.min(F.when(F.col("cum") > F.col("r_hi"), F.col("value"))).alias("x_hi"),
            F.first("below").alias("below"),
            F.first("inside").alias("inside"),
        )
    )
    result = targets.join(ranked, ["column", "p"], "left")
    bracketed = (F.col("below") <= F.col("r_lo")) & (
        F.col("below") + F.col("inside") > F.col("r_hi")
    )
    frac = F.col("pos") - F.col("r_lo")
    quantile = F.col("x_lo") + (F.col("x_hi") - F.col("x_lo")) * frac
    checked = F.when(F.col("n") == 0, F.lit(None).cast("double")).when(
        bracketed, quantile
    ).otherwise(F.raise_error(F.lit("quantile bracket missed its rank; raise the accuracy")))
    return result.select("column", "p", checked.alias("quantile"), *extra_names)


def _narrow(values: DataFrame, rows: list[dict], schema, max_bracket: int, grid: int, accuracy: int) -> list[dict]:
    """Shrink every bracket holding more than ``max_bracket`` values by sketching inside it.

    A bracket that no longer shrinks holds few distinct values, each repeated
    often; those are counted, not sorted, so it is left as it is.

    Only bracket statistics (a few numbers per column and probability) come
    back to the driver; the values stay distributed.
    """
    spark = values.sparkSession
    fractions = [i / grid for i in range(grid + 1)]
    settled: set[tuple] = set()
    while True:
        current = spark.createDataFrame(rows, schema)
        live = current.where(F.col("n") > 0).select("column", "p", "lo", "hi")
        joined = values.join(F.broadcast(live), "column")
        stats = {
            (r["column"], r["p"]): r
            for r in joined.groupBy("column", "p")
            .agg(
                F.count_if(F.col("value") < F.col("lo")).alias("below"),
                F.count_if(F.col("value").between(F.col("lo"), F.col("hi"))).alias("inside"),
            )
            .collect()
        }
        wide = []
        for r in rows:
            st = stats.get((r["column"], r["p"]))
            if st is None:
                continue
            if not (st["below"] <= r["r_lo"] and st["below"] + st["inside"] > r["r_hi"]):
                r["lo"], r["hi"] = float("-inf"), float("inf")
                wide.append(r)
            elif st["inside"] > max_bracket and r["lo"] < r["hi"] and (r["column"], r["p"]) not in settled:
                wide.append(r)
        if not wide:
            break
        bounds = spark.createDataFrame(wide, schema).select("column", "p", "lo", "hi")
        inner = (
            values.join(F.broadcast(bounds), "column")
            .where(F.col("value").between(F.col("lo"), F.col("hi")))
            .groupBy("column", "p")
            .agg(
                F.count_if(F.lit(True)).alias("inside"),
                F.percentile_approx("value", fractions, accuracy).alias("g"),
            )
        )
        below = {
            (r["column"], r["p"]): r["below"]
            for r in values.join(F.broadcast(bounds), "column")
            .groupBy("column", "p")
            .agg(F.count_if(F.col("value") < F.col("lo")).alias("below"))
            .collect()
        }
        for g in inner.collect():
            r = next(t for t in wide if t["column"] == g["column"] and t["p"] == g["p"])
            k = g["inside"]
            base = below[(g["column"], g["p"])]
            slack = 3.0 / accuracy
            f_lo = max(0.0, (r["r_lo"] - base) / max(1, k) - slack)
            f_hi = min(1.0, (r["r_hi"] - base + 1) / max(1, k) + slack)
            i_lo = max(0, min(grid, int(f_lo * grid)))
            i_hi = max(0, min(grid, -(-f_hi * grid // 1)))
            bounds = float(g["g"][i_lo]), float(g["g"][int(i_hi)])
            if bounds == (r["lo"], r["hi"]):
                settled.add((r["column"], r["p"]))
            r["lo"], r["hi"] = bounds
    return rows


def quantile_table(
    values: DataFrame,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
    extra: Sequence = (),
) -> DataFrame:
    """One row per column with one quantile column per probability, named by ``names``, plus ``extra``."""
    q = exact_quantiles(values, probs, accuracy, extra)
    extra_names = [c for c in q.columns if c not in ("column", "p", "quantile")]
    return q.groupBy("column").agg(
        *[F.max(F.when(F.col("p") == float(p), F.col("quantile"))).alias(n) for p, n in zip(probs, names)],
        *[F.first(c).alias(c) for c in extra_names],
    )
