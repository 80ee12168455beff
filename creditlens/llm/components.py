"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): for every node of ``edges`` (two columns) the smallest node it is connected to.

    Alternates two star operations until nothing changes. Edges always point
    from a larger node to a smaller one. The *large star* lets each node's
    larger neighbours point to the smallest node it knows; the *small star*
    does so for its smaller neighbours and itself. Both keep components whole,
    and the number of rounds grows with the logarithm of the longest chain.
    Self-loops, repeated and reversed edges are harmless; nodes without edges
    do not appear.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    current = stored(
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct(), "components"
    )
    state = None
    while True:
        summary = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if summary == state or summary[0] == 0:
            break
        state = summary
        lowest = current.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        large = (
            current.join(lowest, F.col("lo") == F.col("node"), "left")
            .select("hi", F.coalesce("least", "lo").alias("lo"))
            .distinct()
        )
        large = stored(large, "components")
        lowest = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        pointed = large.join(lowest, F.col("hi") == F.col("node")).select(
            F.explode(F.array(F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")), F.struct("hi", F.col("least").alias("lo")))).alias("e")
        )
        current = stored(pointed.select("e.hi", "e.lo").where("hi > lo").distinct(), "components")
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots).distinct()
