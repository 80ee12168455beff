"""DuckDB statements of what the forest jobs return: trees walked with a recursive query,
contributions from each leaf's path (path-dependent tree SHAP for three features)."""

from creditlens.plans.features_sql import ACCOUNT_FEATURES_SQL
from creditlens.plans.labeling_sql import LABELS, SPLIT

_SCORABLE = f"""
accounts AS (SELECT * FROM ({ACCOUNT_FEATURES_SQL})
             WHERE amount_mean IS NOT NULL AND avg_momentum IS NOT NULL AND max_velocity IS NOT NULL)
"""

_CHAMPION = "(SELECT MAX(model_version) FROM model_registry WHERE alias = 'champion')"


def _split_nodes(versions: str) -> str:
    """CTE ``nodes``: stored nodes with ``is_split``, true when the node names a known feature, has a
    threshold and both children are stored; any other node is a leaf."""
    return f"""
nodes0 AS (SELECT DISTINCT * FROM forest_nodes WHERE model_version IN {versions}),
nodes AS (
  SELECT n.*, COALESCE(n.feature IN ('amount_mean', 'avg_momentum', 'max_velocity') AND n.threshold IS NOT NULL
                       AND l.node_id IS NOT NULL AND r.node_id IS NOT NULL, FALSE) AS is_split
  FROM nodes0 n
  LEFT JOIN nodes0 l ON l.model_version = n.model_version AND l.tree_id = n.tree_id AND l.node_id = n.left_child
  LEFT JOIN nodes0 r ON r.model_version = n.model_version AND r.tree_id = n.tree_id AND r.node_id = n.right_child
)
"""


def _walk(rows: str, versions: str) -> str:
    """CTEs ``walk`` (row, version, tree, leaf value) for the rows in CTE ``rows``."""
    return _split_nodes(versions) + f""",
walk AS (
  SELECT r.AccountId, n.model_version, n.tree_id, n.node_id, r.amount_mean, r.avg_momentum, r.max_velocity
  FROM {rows} r, nodes n WHERE n.node_id = 0
  UNION ALL
  SELECT w.AccountId, w.model_version, w.tree_id,
         CASE WHEN (CASE n.feature WHEN 'amount_mean' THEN w.amount_mean WHEN 'avg_momentum' THEN w.avg_momentum
                                   ELSE w.max_velocity END) <= n.threshold
              THEN n.left_child ELSE n.right_child END,
         w.amount_mean, w.avg_momentum, w.max_velocity
  FROM walk w JOIN nodes n ON n.model_version = w.model_version AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.is_split
),
leaf AS (
  SELECT w.AccountId, w.model_version, AVG(n.pos_weight / (n.neg_weight + n.pos_weight)) AS probability
  FROM walk w JOIN nodes n ON n.model_version = w.model_version AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE NOT n.is_split GROUP BY ALL
)
"""


FOREST_PROBABILITY_SQL = (
    "WITH RECURSIVE " + _SCORABLE + "," + _walk("accounts", "(SELECT model_version FROM model_registry)")
    + "SELECT AccountId, CAST(model_version AS INTEGER) AS model_version, probability FROM leaf"
)

SCORE_ACCOUNTS_SQL = (
    "WITH RECURSIVE " + _SCORABLE + "," + _walk("accounts", f"({_CHAMPION})")
    + """SELECT a.AccountId, a.amount_mean, a.avg_momentum, a.max_velocity, l.probability,
                CAST(l.probability >= 0.5 AS INTEGER) AS is_high_risk
         FROM accounts a JOIN leaf l USING (AccountId)"""
)

_AUC = (
    "WITH RECURSIVE evaluation AS (" + SPLIT + " SELECT * FROM split), "
    + _walk("evaluation", "(SELECT model_version FROM model_registry)")
    + """,
scored AS (SELECT l.model_version, ROUND(l.probability, 12) AS probability, e.is_high_risk FROM leaf l JOIN evaluation e USING (AccountId)),
per AS (SELECT model_version, probability, COUNT(*) FILTER (WHERE is_high_risk = 1) AS pos,
               COUNT(*) FILTER (WHERE is_high_risk = 0) AS neg FROM scored GROUP BY ALL),
cum AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_version ORDER BY probability
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per),
auc AS (SELECT CAST(model_version AS INTEGER) AS model_version, SUM(pos + neg) AS n_rows, SUM(pos) AS n_positive,
               CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
                    THEN SUM(pos * (below + 0.5 * neg)) / (SUM(pos)::DOUBLE * SUM(neg)) END AS auc
        FROM cum GROUP BY model_version)
"""
)

MODEL_AUC_SQL = _AUC + "SELECT model_version, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_positive AS BIGINT) AS n_positive, auc FROM auc"

CHAMPION_CHALLENGER_SQL = _AUC + f"""
SELECT CAST({_CHAMPION} AS INTEGER) AS champion_version,
       CAST((SELECT MAX(model_version) FROM model_registry WHERE alias = 'challenger') AS INTEGER) AS challenger_version,
       (SELECT auc FROM auc WHERE model_version = {_CHAMPION}) AS champion_auc,
       (SELECT auc FROM auc WHERE model_version = (SELECT MAX(model_version) FROM model_registry WHERE alias = 'challenger'))
         AS challenger_auc
"""
CHAMPION_CHALLENGER_SQL = (
    "SELECT *, COALESCE(challenger_auc > champion_auc, FALSE) AS promote FROM (" + CHAMPION_CHALLENGER_SQL + ")"
)

# Every leaf of the champion with its (low, high] bounds and cover-ratio
# products per feature: a = amount_mean, m = avg_momentum, v = max_velocity.
CHAMPION_LEAVES = _split_nodes(f"({_CHAMPION})") + """,
ntrees AS (SELECT COUNT(DISTINCT tree_id) AS t FROM nodes),
path AS (
  SELECT tree_id, node_id, -1e308::DOUBLE AS lo_a, 1e308::DOUBLE AS hi_a, -1e308::DOUBLE AS lo_m, 1e308::DOUBLE AS hi_m,
         -1e308::DOUBLE AS lo_v, 1e308::DOUBLE AS hi_v,
         1.0::DOUBLE AS z_a, 1.0::DOUBLE AS z_m, 1.0::DOUBLE AS z_v
  FROM nodes WHERE node_id = 0
  UNION ALL
  SELECT p.tree_id, c.node_id,
         CASE WHEN n.feature = 'amount_mean' AND c.node_id = n.right_child THEN GREATEST(p.lo_a, n.threshold) ELSE p.lo_a END,
         CASE WHEN n.feature = 'amount_mean' AND c.node_id = n.left_child THEN LEAST(p.hi_a, n.threshold) ELSE p.hi_a END,
         CASE WHEN n.feature = 'avg_momentum' AND c.node_id = n.right_child THEN GREATEST(p.lo_m, n.threshold) ELSE p.lo_m END,
         CASE WHEN n.feature = 'avg_momentum' AND c.node_id = n.left_child THEN LEAST(p.hi_m, n.threshold) ELSE p.hi_m END,
         CASE WHEN n.feature = 'max_velocity' AND c.node_id = n.right_child THEN GREATEST(p.lo_v, n.threshold) ELSE p.lo_v END,
         CASE WHEN n.feature = 'max_velocity' AND c.node_id = n.left_child THEN LEAST(p.hi_v, n.threshold) ELSE p.hi_v END,
         p.z_a * CASE WHEN n.feature = 'amount_mean' THEN (c.neg_weight + c.pos_weight) / (n.neg_weight + n.pos_weight) ELSE 1 END,
         p.z_m * CASE WHEN n.feature = 'avg_momentum' THEN (c.neg_weight + c.pos_weight) / (n.neg_weight + n.pos_weight) ELSE 1 END,
         p.z_v * CASE WHEN n.feature = 'max_velocity' THEN (c.neg_weight + c.pos_weight) / (n.neg_weight + n.pos_weight) ELSE 1 END
  FROM path p
  JOIN nodes n ON n.tree_id = p.tree_id AND n.node_id = p.node_id
  JOIN nodes c ON c.tree_id = p.tree_id AND (c.node_id = n.left_child OR c.node_id = n.right_child)
  WHERE n.is_split
),
leaves AS (
  SELECT p.*, n.pos_weight / (n.neg_weight + n.pos_weight) / (SELECT t FROM ntrees) AS val
  FROM path p JOIN nodes n ON n.tree_id = p.tree_id AND n.node_id = p.node_id WHERE NOT n.is_split
)
"""

_SHAP_TERMS = """
  SUM(val * z_a * z_m * z_v) AS base_value,
  SUM(val * o_a * o_m * o_v) AS probability,
  SUM(val * (o_a - z_a) * (z_m * z_v / 3 + (o_m * z_v + z_m * o_v) / 6 + o_m * o_v / 3)) AS phi_amount_mean,
  SUM(val * (o_m - z_m) * (z_a * z_v / 3 + (o_a * z_v + z_a * o_v) / 6 + o_a * o_v / 3)) AS phi_avg_momentum,
  SUM(val * (o_v - z_v) * (z_a * z_m / 3 + (o_a * z_m + z_a * o_m) / 6 + o_a * o_m / 3)) AS phi_max_velocity
"""


def _shap_over(rows: str, key: str) -> str:
    return f"""
ind AS (
  SELECT r.{key}, l.val, l.z_a, l.z_m, l.z_v,
         CAST(r.amount_mean > l.lo_a AND r.amount_mean <= l.hi_a AS DOUBLE) AS o_a,
         CAST(r.avg_momentum > l.lo_m AND r.avg_momentum <= l.hi_m AS DOUBLE) AS o_m,
         CAST(r.max_velocity > l.lo_v AND r.max_velocity <= l.hi_v AS DOUBLE) AS o_v
  FROM {rows} r, leaves l
),
shap AS (SELECT {key}, {_SHAP_TERMS} FROM ind GROUP BY {key})
"""


TREE_SHAP_SQL = (
    "WITH RECURSIVE " + _SCORABLE + "," + CHAMPION_LEAVES + "," + _shap_over("accounts", "AccountId")
    + "SELECT AccountId, base_value, probability, phi_amount_mean, phi_avg_momentum, phi_max_velocity FROM shap"
)

GLOBAL_IMPORTANCE_SQL = (
    "WITH RECURSIVE " + _SCORABLE + "," + CHAMPION_LEAVES + "," + _shap_over("accounts", "AccountId")
    + """,
long AS (SELECT 'amount_mean' AS feature, phi_amount_mean AS phi FROM shap
         UNION ALL SELECT 'avg_momentum', phi_avg_momentum FROM shap
         UNION ALL SELECT 'max_velocity', phi_max_velocity FROM shap),
agg AS (SELECT feature, AVG(ABS(phi)) AS mean_abs_phi, AVG(phi) AS mean_phi FROM long GROUP BY feature)
SELECT feature, mean_abs_phi, mean_phi, CAST(ROW_NUMBER() OVER (ORDER BY mean_abs_phi DESC, feature) AS INTEGER) AS rank
FROM agg
"""
)

# Per scorable account: features, proxy label from the newest stored
# centroids, champion probability and decision at 0.5, the largest rounded
# contribution (ties to the first in model order) as text, and the outcome.
ACCOUNT_RISK_REPORT_SQL = (
    "WITH RECURSIVE " + LABELS.strip()[len("WITH "):] + """,
kept AS (SELECT * FROM labeled WHERE amount_mean IS NOT NULL AND avg_momentum IS NOT NULL AND max_velocity IS NOT NULL),"""
    + CHAMPION_LEAVES + "," + _shap_over("kept", "AccountId")
    + """,
rounded AS (SELECT AccountId, probability, ROUND(phi_amount_mean, 4) AS c_a, ROUND(phi_avg_momentum, 4) AS c_m,
                   ROUND(phi_max_velocity, 4) AS c_v FROM shap),
top AS (
  SELECT AccountId, arg_max(f, [ABS(c), -i]) AS top_feature, arg_max(c, [ABS(c), -i]) AS contribution
  FROM (SELECT AccountId, 'amount_mean' AS f, c_a AS c, 0 AS i FROM rounded
        UNION ALL SELECT AccountId, 'avg_momentum', c_m, 1 FROM rounded
        UNION ALL SELECT AccountId, 'max_velocity', c_v, 2 FROM rounded)
  GROUP BY AccountId
)
SELECT k.AccountId, k.txn_count, k.amount_sum, k.recency_days, k.amount_mean, k.avg_momentum, k.max_velocity,
       k.is_high_risk AS proxy_label, r.probability, CAST(r.probability >= 0.5 AS INTEGER) AS is_high_risk,
       t.top_feature,
       t.top_feature || CASE WHEN t.contribution > 0 THEN ' raised' ELSE ' lowered' END || ' risk by '
         || printf('%.4f', ABS(t.contribution)) AS reason,
       CASE WHEN r.probability >= 0.5 THEN 'LOAN DENIED' ELSE 'LOAN GRANTED' END AS outcome
FROM kept k JOIN rounded r USING (AccountId) JOIN top t USING (AccountId)
"""
)
