"""What a forest would have said to other feature values."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from creditlens.operators.forest import CompiledForest
from creditlens.session import ship_package


def change_shares(forest: CompiledForest, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How much each feature contributed to the change of probability from ``before`` to ``after``.

    The Shapley value over the order in which features take their later value;
    a row's shares sum to the change.
    """
    d = before.shape[1]
    score = {s: forest.predict(np.where(np.array([j in s for j in range(d)]), after, before)) for r in range(d + 1) for s in itertools.combinations(range(d), r)}
    shares = np.zeros_like(before)
    for s, value in score.items():
        weight = math.factorial(len(s)) * math.factorial(d - 1 - len(s)) / math.factorial(d) if len(s) < d else 0.0
        for j in set(range(d)) - set(s):
            shares[:, j] += weight * (score[tuple(sorted((*s, j)))] - value)
    return shares


def with_change_shares(changes: DataFrame, forest: CompiledForest, features: Sequence[str], before: str = "before_") -> DataFrame:
    """``changes`` (features beside their earlier values, prefixed ``before``) with ``share_<feature>`` columns."""
    spark = changes.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(forest)
    order = list(forest.features)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema.fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            old = pdf[[f"{before}{f}" for f in order]].to_numpy(dtype=np.float64)
            shares = change_shares(shared.value, old, pdf[order].to_numpy(dtype=np.float64))
            yield pdf.assign(**{f"share_{f}": shares[:, order.index(f)] for f in features})

    return changes.mapInPandas(run, schema + "".join(f", share_{f} double" for f in features))


def nearest_grant(forest: CompiledForest, row: np.ndarray, feature: int, limit: float) -> tuple[str | None, float | None]:
    """(direction, boundary) of the nearest values of one feature that bring the probability below ``limit``.

    The forest must have its leaf table. With the other features fixed, each
    tree is a step function of this one, made of the leaves that remain in
    reach; their sum changes only at the ends of those leaves.
    """
    low, high = forest.leaf_low, forest.leaf_high
    others = [k for k in range(len(row)) if k != feature]
    reached = np.flatnonzero(np.all((row[others] > low[:, others]) & (row[others] <= high[:, others]), axis=1) & (low[:, feature] < high[:, feature]))
    start, stop, value = low[reached, feature], high[reached, feature], forest.leaf_value[reached]
    steps = np.unique(np.concatenate([start, stop]))
    steps = steps[np.isfinite(steps)]
    # Part k lies above steps[k - 1] and ends with steps[k].
    change = np.zeros(len(steps) + 2)
    np.add.at(change, np.where(np.isfinite(start), np.searchsorted(steps, start) + 1, 0), value)
    np.subtract.at(change, np.where(np.isfinite(stop), np.searchsorted(steps, stop) + 1, len(steps) + 1), value)
    level = np.cumsum(change)[: len(steps) + 1]
    close = np.flatnonzero(np.abs(level - limit) < 1e-9)
    if len(close):  # decide these as scoring does, summed tree by tree
        probes = np.tile(row, (len(close), 1))
        probes[:, feature] = np.append(steps, np.inf)[close]
        level[close] = forest.predict(probes)
    grants = np.flatnonzero(level < limit)
    here = int(np.searchsorted(steps, row[feature]))
    below, above = grants[grants < here], grants[grants > here]
    down = float(steps[below[-1]]) if len(below) else None
    up = float(steps[above[0] - 1]) if len(above) else None
    if down is None and up is None:
        return None, None
    if up is None or down is not None and row[feature] - down <= up - row[feature]:
        return "down", down
    return "up", up


def nearest_grants(denied: DataFrame, forest: CompiledForest, key: str, limit: str, features: Sequence[str]) -> DataFrame:
    """(key, feature, value, direction, boundary): one row per row of ``denied`` and feature."""
    spark = denied.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(forest.ensure_leaves())
    order = [forest.features.index(f) for f in features]
    kind = denied.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[shared.value.features].to_numpy(dtype=np.float64)
            rows = [
                (k, f, row[j], *nearest_grant(shared.value, row, j, t))
                for k, row, t in zip(pdf[key], x, pdf[limit])
                for f, j in zip(features, order)
            ]
            yield pd.DataFrame(rows, columns=[key, "feature", "value", "direction", "boundary"])

    columns = [key, limit, *features]
    return denied.select(*columns).mapInPandas(run, f"{key} {kind}, feature string, value double, direction string, boundary double")
