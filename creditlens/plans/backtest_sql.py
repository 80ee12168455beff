"""DuckDB statement of what the label outcome job returns (tables as views by name)."""

from creditlens.plans.features_sql import ACCOUNT_FEATURES_SQL, PARSED_TRANSACTIONS
from creditlens.plans.labeling_sql import LABELS

# The account features as they stood on 1 July 2024: only earlier rows exist, and recency runs to that day.
_PAST_ACCOUNTS = ACCOUNT_FEATURES_SQL.replace("AND AccountId IS NOT NULL", "AND AccountId IS NOT NULL AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'").replace(
    "2025-01-01", "2024-07-01"
)

LABEL_OUTCOMES_SQL = LABELS.replace(ACCOUNT_FEATURES_SQL, _PAST_ACCOUNTS) + f""",
later AS (
  SELECT AccountId, COUNT(*) AS n, MAX(CAST(FraudResult = 1 AS INTEGER)) AS fraud FROM ({PARSED_TRANSACTIONS} SELECT * FROM parsed)
  WHERE ts >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY AccountId
)
SELECT is_high_risk, COUNT(*) AS n_accounts, AVG(CAST(later.n IS NULL AS INTEGER)) AS inactive_share,
       AVG(COALESCE(fraud, 0)) AS fraud_share, AVG(COALESCE(later.n, 0)) AS mean_later_count
FROM labeled LEFT JOIN later ON labeled.AccountId = later.AccountId GROUP BY is_high_risk
"""
