-- with: stripped, cleaned, lookup, enriched, features, scored
WITH t AS (SELECT model_name, median(score) AS threshold FROM scores GROUP BY model_name),
s AS (SELECT s.*, t.threshold, s.score >= t.threshold AS predicted FROM scores s JOIN t USING (model_name)),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, kind ORDER BY purchase_time, user_id, signup_time, purchase_value,
      device_id, source, browser, sex, age, ip_address, class) AS rn
  FROM (
    SELECT *, 'true_positive' AS kind FROM s WHERE predicted AND label = 1
    UNION ALL SELECT *, 'false_positive' FROM s WHERE predicted AND label = 0
    UNION ALL SELECT *, 'false_negative' FROM s WHERE NOT predicted AND label = 1
    UNION ALL SELECT *, 'any1' FROM s WHERE label = 1
    UNION ALL SELECT *, 'any0' FROM s WHERE label = 0
  ) u
),
firsts AS (SELECT * FROM ordered WHERE rn = 1),
cases AS (
  SELECT m.model_name, c.case_type, c.fallback_kind FROM (SELECT DISTINCT model_name FROM scores) m,
    (VALUES ('true_positive', 'any1'), ('false_positive', 'any0'), ('false_negative', 'any1')) c(case_type, fallback_kind)
)
SELECT c.model_name, c.case_type, t.threshold, f.model_name IS NULL AS fallback,
  coalesce(f.user_id, g.user_id) AS user_id, coalesce(f.signup_time, g.signup_time) AS signup_time,
  coalesce(f.purchase_time, g.purchase_time) AS purchase_time, coalesce(f.purchase_value, g.purchase_value) AS purchase_value,
  coalesce(f.device_id, g.device_id) AS device_id, coalesce(f.source, g.source) AS source,
  coalesce(f.browser, g.browser) AS browser, coalesce(f.sex, g.sex) AS sex, coalesce(f.age, g.age) AS age,
  coalesce(f.ip_address, g.ip_address) AS ip_address, coalesce(f.class, g.class) AS class,
  coalesce(f.score, g.score) AS score, coalesce(f.label, g.label) AS label
FROM cases c JOIN t USING (model_name)
LEFT JOIN firsts f ON f.model_name = c.model_name AND f.kind = c.case_type
LEFT JOIN firsts g ON g.model_name = c.model_name AND g.kind = c.fallback_kind
