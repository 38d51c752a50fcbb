-- with: stripped, cleaned, lookup, enriched
WITH levels AS (
  SELECT 0 AS col_pos, 'source' AS column_name, source AS level FROM enriched GROUP BY source
  UNION ALL SELECT 1, 'browser', browser FROM enriched GROUP BY browser
  UNION ALL SELECT 2, 'sex', sex FROM enriched GROUP BY sex
  UNION ALL SELECT 3, 'country', country FROM enriched GROUP BY country
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY col_pos ORDER BY level) AS r FROM levels WHERE level IS NOT NULL
), dummies AS (
  SELECT column_name, level, row_number() OVER (ORDER BY col_pos, level) AS k FROM kept WHERE r > 1
)
SELECT * FROM (VALUES (0, 'purchase_value', 'purchase_value', NULL), (1, 'age', 'age', NULL),
  (2, 'time_since_signup', 'time_since_signup', NULL), (3, 'hour_of_day', 'hour_of_day', NULL),
  (4, 'day_of_week', 'day_of_week', NULL), (5, 'txn_count_24h', 'txn_count_24h', NULL)) v(position, feature_name, column_name, level)
UNION ALL
SELECT CAST(5 + k AS INTEGER), column_name || '_' || level, column_name, level FROM dummies
