-- with: stripped, cleaned, lookup, enriched, features, scored
WITH means AS (
  SELECT model_name, feature, avg(feature_value) AS m FROM term_values WHERE feature <> 'intercept' GROUP BY ALL
), base AS (
  SELECT t.model_name, coalesce(sum(CASE WHEN t.feature = 'intercept' THEN t.coefficient END), 0.0)
       + coalesce(sum(CASE WHEN t.feature <> 'intercept' THEN t.coefficient * m.m END), 0.0) AS base_value
  FROM terms t LEFT JOIN means m USING (model_name, feature) GROUP BY t.model_name
)
SELECT v.model_name, v.user_id, v.signup_time, v.purchase_time, v.purchase_value, v.device_id, v.source, v.browser,
  v.sex, v.age, v.ip_address, v.class, v.feature, v.feature_value, v.coefficient * (v.feature_value - m.m) AS attribution,
  b.base_value
FROM term_values v JOIN means m USING (model_name, feature) JOIN base b USING (model_name)
WHERE v.feature <> 'intercept'
