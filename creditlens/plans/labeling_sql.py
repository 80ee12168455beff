"""DuckDB statements of what the labeling jobs return (tables as views by name).

Labels come from the stored centroids of the highest labeler version, applied
to accounts standardized with population moments.
"""

from creditlens.plans.features_sql import ACCOUNT_FEATURES_SQL


def _labels(version: str = "(SELECT MAX(labeler_version) FROM rfm_centroids)") -> str:
    return f"""
WITH accounts AS ({ACCOUNT_FEATURES_SQL}),
mom AS (SELECT AVG(recency_days::DOUBLE) AS m_r, AVG(txn_count::DOUBLE) AS m_t, AVG(amount_sum) AS m_a,
               COALESCE(NULLIF(STDDEV_POP(recency_days::DOUBLE), 0), 1) AS s_r,
               COALESCE(NULLIF(STDDEV_POP(txn_count::DOUBLE), 0), 1) AS s_t,
               COALESCE(NULLIF(STDDEV_POP(amount_sum), 0), 1) AS s_a FROM accounts),
z AS (SELECT a.*, (recency_days - m_r) / s_r AS z_r, (txn_count - m_t) / s_t AS z_t, (amount_sum - m_a) / s_a AS z_a
      FROM accounts a, mom),
cent AS (SELECT * FROM rfm_centroids WHERE labeler_version = {version}),
assigned AS (
  SELECT z.*, arg_min(c.cluster_id, [(z_r - c.recency_days) ** 2 + (z_t - c.txn_count) ** 2 + (z_a - c.amount_sum) ** 2,
                                    c.cluster_id::DOUBLE]) AS cluster_id,
         ANY_VALUE(c.labeler_version) AS labeler_version
  FROM z, cent c GROUP BY ALL
),
activity AS (
  SELECT c.labeler_version, c.cluster_id, COUNT(a.AccountId) AS n_accounts, AVG(a.txn_count::DOUBLE) AS mean_txn_count
  FROM cent c LEFT JOIN assigned a ON a.cluster_id = c.cluster_id GROUP BY ALL
),
high AS (SELECT cluster_id FROM activity WHERE n_accounts > 0 ORDER BY mean_txn_count, cluster_id LIMIT 1),
labeled AS (
  SELECT a.*, CAST(a.cluster_id = (SELECT cluster_id FROM high) AS INTEGER) AS is_high_risk FROM assigned a
)
"""


LABELS = _labels()

CLUSTER_ACTIVITY_SQL = LABELS + """
SELECT CAST(labeler_version AS INTEGER) AS labeler_version, CAST(cluster_id AS INTEGER) AS cluster_id, n_accounts,
       mean_txn_count, cluster_id = (SELECT cluster_id FROM high) AS is_high_risk
FROM activity
"""

LABEL_ACCOUNTS_SQL = LABELS + """
SELECT AccountId, CAST(labeler_version AS INTEGER) AS labeler_version, CAST(cluster_id AS INTEGER) AS cluster_id,
       is_high_risk FROM labeled
"""

RISK_SEGMENTS_SQL = LABELS + """
SELECT is_high_risk, COUNT(*) AS n_accounts, COUNT(*) / (SELECT COUNT(*) FROM labeled) AS share,
       AVG(max_velocity) AS mean_max_velocity, AVG(avg_momentum) AS mean_avg_momentum
FROM labeled GROUP BY is_high_risk
"""

LABEL_FLIPS_SQL = f"""
WITH a AS ({_labels('1')} SELECT AccountId, is_high_risk FROM labeled),
b AS ({_labels('2')} SELECT AccountId, is_high_risk FROM labeled)
SELECT COUNT(*) AS n_accounts, COALESCE(SUM(a.is_high_risk), 0)::BIGINT AS high_risk_v1,
       COALESCE(SUM(b.is_high_risk), 0)::BIGINT AS high_risk_v2,
       COUNT(*) FILTER (WHERE a.is_high_risk <> b.is_high_risk) AS flips,
       CASE WHEN COUNT(*) > 0 THEN 1 - COUNT(*) FILTER (WHERE a.is_high_risk <> b.is_high_risk) / COUNT(*) END AS agreement
FROM a JOIN b USING (AccountId)
"""

RFM_SCALER_MOMENTS_SQL = f"""
WITH accounts AS ({ACCOUNT_FEATURES_SQL})
SELECT 'recency_days' AS feature, COUNT(*) AS n, AVG(recency_days::DOUBLE) AS mean,
       STDDEV_POP(recency_days::DOUBLE) AS std_pop, COALESCE(NULLIF(STDDEV_POP(recency_days::DOUBLE), 0), 1) AS scale
FROM accounts
UNION ALL
SELECT 'txn_count', COUNT(*), AVG(txn_count::DOUBLE), STDDEV_POP(txn_count::DOUBLE),
       COALESCE(NULLIF(STDDEV_POP(txn_count::DOUBLE), 0), 1) FROM accounts
UNION ALL
SELECT 'amount_sum', COUNT(*), AVG(amount_sum), STDDEV_POP(amount_sum), COALESCE(NULLIF(STDDEV_POP(amount_sum), 0), 1)
FROM accounts
"""

RFM_STANDARDIZED_SQL = LABELS.split("cent AS")[0].rstrip().rstrip(",") + """
SELECT AccountId, z_r AS z_recency_days, z_t AS z_txn_count, z_a AS z_amount_sum FROM z
"""

# Kept accounts (all model inputs known), test quota per label by largest
# remainder, accounts ranked by md5('42:' || AccountId) within their label.
SPLIT = LABELS + """,
kept AS (SELECT * FROM labeled WHERE amount_mean IS NOT NULL AND avg_momentum IS NOT NULL AND max_velocity IS NOT NULL),
tot AS (SELECT COUNT(*) AS n, CAST(CEIL(0.2 * COUNT(*) - 1e-9) AS BIGINT) AS n_test FROM kept),
per AS (SELECT is_high_risk, COUNT(*) AS k FROM kept GROUP BY is_high_risk),
ex AS (SELECT per.*, tot.n_test * per.k / tot.n AS exact, FLOOR(tot.n_test * per.k / tot.n) AS base, tot.n_test FROM per, tot),
ranked_labels AS (SELECT *, ROW_NUMBER() OVER (ORDER BY exact - base DESC, is_high_risk) AS r,
                         n_test - SUM(base) OVER () AS extra FROM ex),
quota AS (SELECT is_high_risk, base + CASE WHEN r <= extra THEN 1 ELSE 0 END AS q FROM ranked_labels),
split AS (
  SELECT k.*, CASE WHEN ROW_NUMBER() OVER (PARTITION BY k.is_high_risk ORDER BY md5('42:' || k.AccountId), k.AccountId)
                        <= q.q THEN 'test' ELSE 'train' END AS split
  FROM kept k JOIN quota q USING (is_high_risk)
)
"""

STRATIFIED_SPLIT_SQL = SPLIT + "SELECT AccountId, is_high_risk, split FROM split"

CLASS_WEIGHTS_SQL = LABELS + """,
kept AS (SELECT * FROM labeled WHERE amount_mean IS NOT NULL AND avg_momentum IS NOT NULL AND max_velocity IS NOT NULL)
SELECT is_high_risk, COUNT(*) AS n_rows, (SELECT COUNT(*) FROM kept) / (2.0 * COUNT(*)) AS weight
FROM kept GROUP BY is_high_risk
"""
