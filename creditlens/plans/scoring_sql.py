"""DuckDB statements of what the request jobs return (tables as views by name)."""

from creditlens.plans.models_sql import CHAMPION_LEAVES

# One row per request_id; each field passes when it is a JSON number or a
# string spelling a decimal number, with a finite value; the threshold may be
# absent (0.5) and must lie in [0, 1].
VALIDATED = r"""
req AS (SELECT DISTINCT * FROM score_requests),
obj0 AS (SELECT *, COALESCE(json_valid(body), FALSE) AS ok_json FROM req),
obj AS (SELECT *, ok_json AND json_type(CASE WHEN ok_json THEN body ELSE '{}' END) = 'OBJECT' AS is_object FROM obj0),
safe AS (SELECT *, CASE WHEN is_object THEN body ELSE '{}' END AS jb FROM obj),
f AS (
  SELECT *,
    list_transform(['amount_mean', 'max_velocity', 'avg_momentum', 'threshold'], lambda k:
      CASE WHEN NOT is_object THEN NULL
           WHEN json_type(jb, '$.' || k) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN TRY_CAST(json_extract(jb, '$.' || k) AS DOUBLE)
           WHEN json_type(jb, '$.' || k) = 'VARCHAR'
                AND regexp_full_match(json_extract_string(jb, '$.' || k), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(json_extract_string(jb, '$.' || k) AS DOUBLE)
      END) AS vals,
    list_transform(['amount_mean', 'max_velocity', 'avg_momentum', 'threshold'], lambda k:
      is_object AND json_type(jb, '$.' || k) IS NOT NULL) AS present
  FROM safe
),
checked AS (
  SELECT request_id, received_at, body, is_object,
    [CASE WHEN present[i] AND vals[i] IS NOT NULL AND isfinite(vals[i]) THEN vals[i] END FOR i IN range(1, 4)] AS v3,
    present[4] AS has_threshold, vals[4] AS t
  FROM f
),
flags AS (
  SELECT *,
    CASE WHEN NOT is_object THEN ['body']
         ELSE list_filter([CASE WHEN v3[1] IS NULL THEN 'amount_mean' END,
                           CASE WHEN v3[2] IS NULL THEN 'max_velocity' END,
                           CASE WHEN v3[3] IS NULL THEN 'avg_momentum' END,
                           CASE WHEN has_threshold AND NOT COALESCE(isfinite(t) AND t BETWEEN 0 AND 1, FALSE)
                                THEN 'threshold' END], lambda x: x IS NOT NULL)
    END AS failed_fields
  FROM checked
),
validated AS (
  SELECT request_id, timezone('UTC', received_at) AS received_at, body, len(failed_fields) = 0 AS valid, failed_fields,
         CASE WHEN len(failed_fields) = 0 THEN v3[1] END AS amount_mean,
         CASE WHEN len(failed_fields) = 0 THEN v3[2] END AS max_velocity,
         CASE WHEN len(failed_fields) = 0 THEN v3[3] END AS avg_momentum,
         CASE WHEN len(failed_fields) = 0 THEN CASE WHEN has_threshold THEN t ELSE 0.5 END END AS threshold
  FROM flags
)
"""

VALIDATE_SCORE_REQUESTS_SQL = "WITH " + VALIDATED + """
SELECT request_id, received_at, valid, failed_fields, amount_mean, max_velocity, avg_momentum, threshold FROM validated
"""

REQUEST_REJECTS_SQL = "WITH " + VALIDATED + """
SELECT request_id, received_at, body, failed_fields FROM validated WHERE NOT valid
"""

# Valid requests scored by the champion: probability and contributions from
# the champion's leaves (probability = sum of leaf values the row satisfies).
SCORED = "WITH RECURSIVE " + VALIDATED + "," + CHAMPION_LEAVES + """,
ind AS (
  SELECT r.request_id, l.val, l.z_a, l.z_m, l.z_v,
         CAST(r.amount_mean > l.lo_a AND r.amount_mean <= l.hi_a AS DOUBLE) AS o_a,
         CAST(r.avg_momentum > l.lo_m AND r.avg_momentum <= l.hi_m AS DOUBLE) AS o_m,
         CAST(r.max_velocity > l.lo_v AND r.max_velocity <= l.hi_v AS DOUBLE) AS o_v
  FROM validated r, leaves l WHERE r.valid
),
shap AS (
  SELECT request_id,
    SUM(val * o_a * o_m * o_v) AS p,
    SUM(val * (o_a - z_a) * (z_m * z_v / 3 + (o_m * z_v + z_m * o_v) / 6 + o_m * o_v / 3)) AS phi_a,
    SUM(val * (o_m - z_m) * (z_a * z_v / 3 + (o_a * z_v + z_a * o_v) / 6 + o_a * o_v / 3)) AS phi_m,
    SUM(val * (o_v - z_v) * (z_a * z_m / 3 + (o_a * z_m + z_a * o_m) / 6 + o_a * o_m / 3)) AS phi_v
  FROM ind GROUP BY request_id
),
responses AS (
  SELECT s.request_id, CAST(s.p >= v.threshold AS INTEGER) AS is_high_risk, ROUND(s.p, 4) AS probability,
         v.threshold AS threshold_used,
         ROUND(phi_a, 4) AS c_a, ROUND(phi_m, 4) AS c_m, ROUND(phi_v, 4) AS c_v
  FROM shap s JOIN validated v USING (request_id)
)
"""

SCORE_REQUESTS_BATCH_SQL = SCORED + """
SELECT request_id, is_high_risk, probability, threshold_used,
       MAP {'amount_mean': c_a, 'avg_momentum': c_m, 'max_velocity': c_v} AS explanation
FROM responses
"""

LOAN_DECISIONS_SQL = SCORED + """
SELECT request_id, is_high_risk, probability, threshold_used,
       CASE WHEN is_high_risk = 1 THEN 'LOAN DENIED' ELSE 'LOAN GRANTED' END AS outcome
FROM responses
"""

REASON_CODES_SQL = SCORED + """,
top AS (
  SELECT request_id,
         arg_max(f, [ABS(c), -i]) AS top_feature, arg_max(c, [ABS(c), -i]) AS contribution
  FROM (SELECT request_id, 'amount_mean' AS f, c_a AS c, 0 AS i FROM responses
        UNION ALL SELECT request_id, 'avg_momentum', c_m, 1 FROM responses
        UNION ALL SELECT request_id, 'max_velocity', c_v, 2 FROM responses)
  GROUP BY request_id
)
SELECT request_id, top_feature, contribution,
       top_feature || CASE WHEN contribution > 0 THEN ' raised' ELSE ' lowered' END || ' risk by '
         || printf('%.4f', ABS(contribution)) AS reason
FROM top
"""

FACTOR_RANKING_SQL = SCORED + """,
long AS (SELECT request_id, 'amount_mean' AS feature, c_a AS influence FROM responses
         UNION ALL SELECT request_id, 'avg_momentum', c_m FROM responses
         UNION ALL SELECT request_id, 'max_velocity', c_v FROM responses)
SELECT request_id, CAST(ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY influence, feature) AS INTEGER) AS rank,
       feature, influence, CASE WHEN influence > 0 THEN 'raises risk' ELSE 'lowers risk' END AS direction
FROM long
"""
