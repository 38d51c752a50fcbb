-- with: stripped, cleaned, lookup, enriched
WITH cols AS (
  SELECT * FROM (VALUES
    (0, 'user_id', 'bigint'), (1, 'signup_time', 'timestamp_ntz'), (2, 'purchase_time', 'timestamp_ntz'),
    (3, 'purchase_value', 'double'), (4, 'device_id', 'string'), (5, 'source', 'string'), (6, 'browser', 'string'),
    (7, 'sex', 'string'), (8, 'age', 'int'), (9, 'ip_address', 'string'), (10, 'class', 'int')) c(pos, column_name, data_type)
), stats AS (
  SELECT 'user_id' AS column_name, count(*) - count(user_id) AS null_count, count(DISTINCT user_id) AS distinct_count FROM purchases
  UNION ALL SELECT 'signup_time', count(*) - count(signup_time), count(DISTINCT signup_time) FROM purchases
  UNION ALL SELECT 'purchase_time', count(*) - count(purchase_time), count(DISTINCT purchase_time) FROM purchases
  UNION ALL SELECT 'purchase_value', count(*) - count(purchase_value), count(DISTINCT purchase_value) FROM purchases
  UNION ALL SELECT 'device_id', count(*) - count(device_id), count(DISTINCT device_id) FROM purchases
  UNION ALL SELECT 'source', count(*) - count(source), count(DISTINCT source) FROM purchases
  UNION ALL SELECT 'browser', count(*) - count(browser), count(DISTINCT browser) FROM purchases
  UNION ALL SELECT 'sex', count(*) - count(sex), count(DISTINCT sex) FROM purchases
  UNION ALL SELECT 'age', count(*) - count(age), count(DISTINCT age) FROM purchases
  UNION ALL SELECT 'ip_address', count(*) - count(ip_address), count(DISTINCT ip_address) FROM purchases
  UNION ALL SELECT 'class', count(*) - count(class), count(DISTINCT class) FROM purchases
)
SELECT c.column_name, c.data_type, s.null_count, s.distinct_count,
  (SELECT count(*) FROM purchases) AS total_rows,
  (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases) d) AS duplicate_rows,
  (SELECT count(DISTINCT country) FROM enriched) AS distinct_countries
FROM cols c JOIN stats s USING (column_name)
