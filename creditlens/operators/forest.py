"""Score rows with stored random forests and explain the scores with exact tree SHAP.

A forest is a table of nodes (version, tree, node, children, split feature,
threshold, class weights). It is model-sized, so it is collected once (behind a
size check), compiled into flat NumPy arrays and broadcast; rows are then
scored partition by partition with ``mapInPandas``, vectorized over rows and
trees, with no shuffle.

Explanations are path-dependent tree SHAP (Lundberg et al., 2018) in
probability units. For a set S of features, v(S) is the mean over trees of
the expected leaf value when splits on features in S follow the row and other
splits go to both children weighted by child cover over parent cover. Per leaf
this factorizes: with o_j = 1 when the row satisfies every split on feature j
along the leaf's path and z_j the product of cover ratios at those splits,
v(S) = sum over leaves of value * prod_{j in S} o_j * prod_{j not in S} z_j.
Within a tree, v(S) depends only on which of its thresholds a row's features in
S lie between, so it is tabulated once per tree; a row then costs a binary
search per tree and feature, however many leaves there are. Only forests too
large to tabulate are evaluated leaf by leaf.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import ship_package

# Largest forest (in nodes) compiled and broadcast to every task.
MAX_FOREST_NODES = 5_000_000
# Most table cells (8 bytes each) a forest's explanations may use; larger forests are explained leaf by leaf.
MAX_TABLE_CELLS = 10_000_000


@dataclass
class TreeTable:
    """Expected values of one tree: per set of features, one cell for each combination of intervals between thresholds."""

    cuts: list[np.ndarray]  # sorted thresholds per feature
    expected: dict[tuple[int, ...], np.ndarray]


@dataclass
class CompiledForest:
    """One forest as flat arrays; node indices are global across its trees."""

    version: int
    features: list[str]
    feature: np.ndarray  # split feature index per node, -1 at leaves
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # class-1 share at the node
    cover: np.ndarray
    roots: np.ndarray
    depth: int
    # Leaf table for explanations.
    leaf_value: np.ndarray  # value / n_trees
    leaf_low: np.ndarray  # (leaves, d): row must be > low ...
    leaf_high: np.ndarray  # ... and <= high on every feature
    leaf_z: np.ndarray  # (leaves, d) products of cover ratios
    leaf_tree: np.ndarray  # position of the leaf's tree in roots
    tables: list[TreeTable] | None = None  # None until built, or if they would be too large

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean over trees of the class-1 share at the leaf each row reaches."""
        n = x.shape[0]
        if n == 0:
            return np.zeros(0)
        idx = np.tile(self.roots, (n, 1))
        rows = np.arange(n)[:, None]
        for _ in range(self.depth + 1):
            f = self.feature[idx]
            inner = f >= 0
            if not inner.any():
                break
            xv = x[rows, np.where(inner, f, 0)]
            go_left = xv <= self.threshold[idx]
            idx = np.where(inner, np.where(go_left, self.left[idx], self.right[idx]), idx)
        return self.value[idx].mean(axis=1)

    def ensure_leaves(self) -> "CompiledForest":
        """Build the leaf table explanations need (once; scoring alone never needs it)."""
        if len(self.leaf_value) == 0:
            _leaf_table(self)
        return self

    def ensure_tables(self) -> "CompiledForest":
        """Tabulate the expected values of every tree, unless that takes more than ``MAX_TABLE_CELLS``."""
        if self.tables is None:
            self.ensure_leaves()
            self.tables = _tree_tables(self, MAX_TABLE_CELLS)
        return self

    def base_value(self) -> float:
        self.ensure_leaves()
        return float((self.leaf_value * self.leaf_z.prod(axis=1)).sum())

    def shap(self, x: np.ndarray, probability: np.ndarray | None = None) -> np.ndarray:
        """One column of contributions per feature; base + their sum = the forest's probability."""
        if self.tables is None:
            return self.shap_by_leaf(x)
        n, d = x.shape
        every = tuple(range(d))
        v = {s: np.zeros(n) for size in range(1, d) for s in itertools.combinations(every, size)}
        for tree in self.tables:
            cells = [np.searchsorted(cuts, x[:, j]) for j, cuts in enumerate(tree.cuts)]
            for s, total in v.items():
                total += tree.expected[s][tuple(cells[j] for j in s)]
        v[()] = np.full(n, self.base_value())
        v[every] = self.predict(x) if probability is None else probability
        phi = np.zeros((n, d))
        for s, without in v.items():
            for j in set(every) - set(s):
                weight = math.factorial(len(s)) * math.factorial(d - 1 - len(s)) / math.factorial(d)
                phi[:, j] += weight * (v[tuple(sorted((*s, j)))] - without)
        return phi

    def shap_by_leaf(self, x: np.ndarray, block: int = 4_000_000) -> np.ndarray:
        """The same contributions from every leaf in turn: slower, but needs no tables."""
        self.ensure_leaves()
        n, d = x.shape
        leaves = len(self.leaf_value)
        phi = np.zeros((n, d))
        weights = [math.factorial(s) * math.factorial(d - 1 - s) / math.factorial(d) for s in range(d)]
        step = max(1, block // max(1, leaves))
        for start in range(0, n, step):
            xs = x[start : start + step]
            o = [
                ((xs[:, j, None] > self.leaf_low[None, :, j]) & (xs[:, j, None] <= self.leaf_high[None, :, j])).astype(
                    np.float64
                )
                for j in range(d)
            ]
            z = [self.leaf_z[None, :, j] for j in range(d)]
            for j in range(d):
                others = [k for k in range(d) if k != j]
                factor = 0.0
                for size in range(len(others) + 1):
                    for subset in itertools.combinations(others, size):
                        term = weights[size]
                        for k in others:
                            term = term * (o[k] if k in subset else z[k])
                        factor = factor + term
                phi[start : start + step, j] = ((o[j] - z[j]) * factor) @ self.leaf_value
        return phi


def _tree_tables(forest: CompiledForest, max_cells: int) -> list[TreeTable] | None:
    d = len(forest.features)
    subsets = [s for size in range(1, d) for s in itertools.combinations(range(d), size)] if d < 16 else None
    tables, used = [], 0
    ends = np.searchsorted(forest.leaf_tree, np.arange(forest.n_trees + 1))
    for start, end in zip(ends[:-1], ends[1:]):
        low, high, z = forest.leaf_low[start:end], forest.leaf_high[start:end], forest.leaf_z[start:end]
        bounds = np.concatenate([low, high])
        cuts = [np.unique(c[np.isfinite(c)]) for c in bounds.T]
        # The cells of all sets of features are the terms of this product, less those of no and of all features.
        used += math.prod(len(c) + 2 for c in cuts) - math.prod(len(c) + 1 for c in cuts) - 1
        if subsets is None or used > max_cells:
            return None
        inside = []  # per feature: which intervals lead to which leaf
        for j, c in enumerate(cuts):
            edges = np.concatenate([[-np.inf], c, [np.inf]])
            inside.append(((edges[:-1] >= low[:, j, None]) & (edges[1:] <= high[:, j, None])).astype(np.float64))
        expected = {}
        for s in subsets:
            weight = forest.leaf_value[start:end] * np.delete(z, s, axis=1).prod(axis=1)
            *first, last = [inside[j] for j in s]
            for side in first:
                weight = (weight.reshape(len(side), -1, 1) * side[:, None, :]).reshape(len(side), -1)
            expected[s] = (weight.reshape(len(last), -1).T @ last).reshape([len(cuts[j]) + 1 for j in s])
        tables.append(TreeTable(cuts, expected))
    return tables


def _leaf_table(forest: CompiledForest) -> None:
    d = len(forest.features)
    values, lows, highs, zs, trees = [], [], [], [], []
    for tree, root in enumerate(forest.roots):
        stack = [(int(root), np.full(d, -np.inf), np.full(d, np.inf), np.ones(d))]
        while stack:
            node, low, high, z = stack.pop()
            f = forest.feature[node]
            if f < 0:
                values.append(forest.value[node] / forest.n_trees)
                lows.append(low)
                highs.append(high)
                zs.append(z)
                trees.append(tree)
                continue
            t = forest.threshold[node]
            for child, is_left in ((forest.left[node], True), (forest.right[node], False)):
                lo, hi, zz = low.copy(), high.copy(), z.copy()
                if is_left:
                    hi[f] = min(hi[f], t)
                else:
                    lo[f] = max(lo[f], t)
                zz[f] *= forest.cover[child] / forest.cover[node]
                stack.append((int(child), lo, hi, zz))
    forest.leaf_value = np.asarray(values, dtype=np.float64)
    forest.leaf_low = np.asarray(lows, dtype=np.float64).reshape(-1, d)
    forest.leaf_high = np.asarray(highs, dtype=np.float64).reshape(-1, d)
    forest.leaf_z = np.asarray(zs, dtype=np.float64).reshape(-1, d)
    forest.leaf_tree = np.asarray(trees, dtype=np.int64)


def compile_forests(nodes: DataFrame, versions: Sequence[int], features: Sequence[str]) -> dict[int, CompiledForest]:
    """Collect the nodes of ``versions`` (size-checked) and compile one forest per version."""
    wanted = nodes.where(F.col("model_version").isin([int(v) for v in versions]))
    size = wanted.count()
    if size > MAX_FOREST_NODES:
        raise ValueError(f"forest has {size} nodes, more than the {MAX_FOREST_NODES} that may be broadcast")
    pdf = wanted.dropDuplicates(["model_version", "tree_id", "node_id"]).toPandas()
    features = list(features)
    out = {}
    for version, g in pdf.groupby("model_version"):
        g = g.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        index = pd.MultiIndex.from_arrays([g["tree_id"], g["node_id"]])
        own = np.arange(len(g))
        codes = {f: i for i, f in enumerate(features)}
        feat = g["feature"].map(codes).fillna(-1).to_numpy().astype(np.int64)

        def child(column: str) -> np.ndarray:
            target = pd.MultiIndex.from_arrays([g["tree_id"], g[column].fillna(-1).astype(np.int64)])
            return index.get_indexer(target).astype(np.int64)

        left, right = child("left_child"), child("right_child")
        # A node splits only when it names a known feature, has a threshold
        # and both its children are stored; any other node is a leaf and
        # scores with its own class share.
        split = (feat >= 0) & g["threshold"].notna().to_numpy() & (left >= 0) & (right >= 0)
        feat = np.where(split, feat, -1)
        left = np.where(split, left, own)
        right = np.where(split, right, own)
        cover = (g["neg_weight"] + g["pos_weight"]).to_numpy(dtype=np.float64)
        value = g["pos_weight"].to_numpy(dtype=np.float64) / cover
        _break_cycles(feat, left, right)
        tree_ids = np.sort(g["tree_id"].unique())
        roots = index.get_indexer(pd.MultiIndex.from_arrays([tree_ids, np.zeros(len(tree_ids), dtype=np.int64)]))
        if (roots < 0).any():
            raise ValueError("a tree has no root node 0")
        roots = roots.astype(np.int64)
        depth = _max_depth(left, right, feat, roots)
        forest = CompiledForest(
            version=int(version),
            features=features,
            feature=feat,
            threshold=g["threshold"].fillna(np.inf).to_numpy(dtype=np.float64),
            left=left,
            right=right,
            value=value,
            cover=cover,
            roots=roots,
            depth=depth,
            leaf_value=np.zeros(0),
            leaf_low=np.zeros((0, len(features))),
            leaf_high=np.zeros((0, len(features))),
            leaf_z=np.zeros((0, len(features))),
            leaf_tree=np.zeros(0, dtype=np.int64),
        )
        out[int(version)] = forest
    missing = set(int(v) for v in versions) - set(out)
    if missing:
        raise ValueError(f"no nodes stored for model version(s) {sorted(missing)}")
    return out


def _break_cycles(feat: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Turn into leaves the nodes whose child leads back to one of their ancestors."""
    state = np.zeros(len(feat), dtype=np.int8)  # 0 new, 1 on the current path, 2 done
    for start in range(len(feat)):
        if state[start]:
            continue
        stack = [(start, 0)]
        while stack:
            node, step = stack.pop()
            if step == 0:
                state[node] = 1
            if feat[node] < 0 or step == 2:
                state[node] = 2
                continue
            nxt = left[node] if step == 0 else right[node]
            stack.append((node, step + 1))
            if state[nxt] == 1:
                feat[node], left[node], right[node] = -1, node, node
                state[node] = 2
                stack.pop()
            elif state[nxt] == 0:
                stack.append((int(nxt), 0))


def _max_depth(left: np.ndarray, right: np.ndarray, feat: np.ndarray, roots: np.ndarray) -> int:
    depth = 0
    frontier = roots
    while True:
        inner = frontier[feat[frontier] >= 0]
        if len(inner) == 0:
            return depth
        frontier = np.concatenate([left[inner], right[inner]])
        depth += 1


_BROADCASTS: dict[tuple, object] = {}


def _shared(spark, model):
    """One broadcast per compiled model and application, reused by every scoring call."""
    key = (spark.sparkContext.applicationId, id(model))
    handle = _BROADCASTS.get(key)
    if handle is None or handle[0] is not model:
        handle = (model, spark.sparkContext.broadcast(model))
        _BROADCASTS[key] = handle
    return handle[1]


def score_forests(
    df: DataFrame,
    forests: dict[int, CompiledForest],
    keys: Sequence[str],
    features: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """(keys..., carry..., model_version, probability) for every row and forest.

    Rows must have non-null features. ``carry`` columns ride along unchanged,
    so callers never join scores back to their rows.
    """
    keys, features = list(keys), list(features)
    passed = list(dict.fromkeys(keys + list(carry)))
    spark = df.sparkSession
    ship_package(spark)
    shared = _shared(spark, forests)
    fields = {f.name: f for f in df.schema.fields}
    schema = ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in passed)
    schema += ", model_version int, probability double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = shared.value
        for pdf in batches:
            for version, forest in models.items():
                x = pdf[forest.features].to_numpy(dtype=np.float64)  # each forest in its own order
                out = pdf[passed].copy()
                out["model_version"] = np.int32(version)
                out["probability"] = forest.predict(x)
                yield out

    return df.select(*dict.fromkeys(passed + features)).mapInPandas(run, schema)


def explain_forest(
    df: DataFrame,
    forest: CompiledForest,
    keys: Sequence[str],
    features: Sequence[str],
    keep_features: bool = False,
) -> DataFrame:
    """(keys..., [features...,] base_value, probability, phi_<feature>...) for every row."""
    keys, features = list(keys), list(features)
    spark = df.sparkSession
    ship_package(spark)
    forest.ensure_tables()
    shared = _shared(spark, forest)
    carried = keys + (features if keep_features else [])
    key_fields = [f for f in df.schema.fields if f.name in carried]
    key_fields.sort(key=lambda f: carried.index(f.name))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    schema += ", base_value double, probability double, " + ", ".join(f"phi_{f} double" for f in features)
    order = [forest.features.index(f) for f in features]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        base = model.base_value()
        for pdf in batches:
            x = pdf[model.features].to_numpy(dtype=np.float64)
            probability = model.predict(x)
            phi = model.shap(x, probability)
            out = pdf[carried].copy()
            out["base_value"] = base
            out["probability"] = probability
            for name, j in zip(features, order):
                out[f"phi_{name}"] = phi[:, j]
            yield out

    return df.select(*dict.fromkeys(carried + features)).mapInPandas(run, schema)
