"""DuckDB statements of what the ingest and feature jobs return (tables as views by name)."""

# Deduplicated raw rows with the transaction time read as a UTC instant
# (ISO-8601 with 'T' or a space, up to 6 fraction digits, 'Z', an offset or
# no zone meaning UTC); unreadable text gives NULL.
PARSED_TRANSACTIONS = r"""
WITH raw AS (SELECT DISTINCT * FROM transactions),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(TransactionStartTime,
           '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                            THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ)
    END AS ts
  FROM raw
)
"""

INGEST_TRANSACTIONS_SQL = PARSED_TRANSACTIONS + """
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode,
       ProviderId, ProductId, ProductCategory, ChannelId, Amount, Value,
       timezone('UTC', ts) AS event_time, PricingStrategy, FraudResult
FROM parsed WHERE ts IS NOT NULL
"""

TRANSACTION_QUARANTINE_SQL = PARSED_TRANSACTIONS + """
SELECT TransactionId, TransactionStartTime,
       CASE WHEN TransactionStartTime IS NULL OR TransactionStartTime = '' THEN 'missing_time'
            ELSE 'unreadable_time' END AS reason
FROM parsed WHERE ts IS NULL
"""

# Frames by brute force: every earlier-or-equal row of the account in the
# last 30 days, ties broken by TransactionId; sums in exact decimals.
_FRAMES = PARSED_TRANSACTIONS + """,
clean AS (
  SELECT TransactionId, AccountId, Amount, ts, CAST(Amount AS DECIMAL(38, 6)) AS amt
  FROM parsed WHERE ts IS NOT NULL AND AccountId IS NOT NULL
),
framed AS (
  SELECT r.TransactionId, r.AccountId, r.ts, r.Amount,
         SUM(o.amt) AS mom, COUNT(o.amt) AS vel
  FROM clean r JOIN clean o
    ON o.AccountId = r.AccountId
   AND o.ts > r.ts - INTERVAL 30 DAY
   AND (o.ts < r.ts OR (o.ts = r.ts AND o.TransactionId <= r.TransactionId))
  GROUP BY r.TransactionId, r.AccountId, r.ts, r.Amount
)
"""

TRANSACTION_FEATURES_SQL = _FRAMES + """
SELECT TransactionId, AccountId, timezone('UTC', ts) AS event_time, Amount,
       CASE WHEN vel > 0 THEN CAST(mom AS DOUBLE) END AS spending_momentum_30d,
       CAST(vel AS DOUBLE) AS txn_velocity_30d
FROM framed
"""

ACCOUNT_FEATURES_SQL = _FRAMES + """
SELECT AccountId,
       COUNT(*) AS txn_count,
       COALESCE(CAST(SUM(CAST(Amount AS DECIMAL(38, 6))) AS DOUBLE), 0) AS amount_sum,
       CASE WHEN COUNT(Amount) > 0
            THEN COALESCE(CAST(SUM(CAST(Amount AS DECIMAL(38, 6))) AS DOUBLE), 0) / COUNT(Amount) END AS amount_mean,
       CAST(SUM(CASE WHEN vel > 0 THEN mom END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN vel > 0 THEN mom END), 0) AS avg_momentum,
       CAST(MAX(vel) AS DOUBLE) AS max_velocity,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(MAX(ts))) / 86400000000.0) AS BIGINT)
         AS recency_days
FROM framed GROUP BY AccountId
"""


def _summary(key: str) -> str:
    return PARSED_TRANSACTIONS.replace("SELECT DISTINCT * FROM transactions", "SELECT * FROM transactions") + f"""
SELECT {key},
       COALESCE(CAST(SUM(CAST(Amount AS DECIMAL(38, 6))) AS DOUBLE), 0) AS Amount_sum,
       COALESCE(CAST(SUM(CAST(Amount AS DECIMAL(38, 6))) AS DOUBLE), 0) / NULLIF(COUNT(Amount), 0) AS Amount_mean,
       STDDEV_SAMP(Amount) AS Amount_std,
       COALESCE(CAST(SUM(CAST(Value AS DECIMAL(38, 6))) AS DOUBLE), 0) AS Value_sum,
       COALESCE(CAST(SUM(CAST(Value AS DECIMAL(38, 6))) AS DOUBLE), 0) / NULLIF(COUNT(Value), 0) AS Value_mean,
       COUNT(*) AS TransactionId_count,
       MAX(FraudResult) AS FraudResult_max,
       timezone('UTC', MAX(ts)) AS last_txn,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(MAX(ts))) / 86400000000.0) AS BIGINT)
         AS recency_days
FROM parsed WHERE {key} IS NOT NULL GROUP BY {key}
"""


CUSTOMER_SUMMARY_SQL = _summary("AccountId")
CUSTOMER_ID_SUMMARY_SQL = _summary("CustomerId")
