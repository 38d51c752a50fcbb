terms AS (
  SELECT model_name, feature, coefficient FROM model_coefficients
),
models AS (SELECT DISTINCT model_name FROM model_coefficients),
term_values AS (
  SELECT m.model_name, f.user_id, f.signup_time, f.purchase_time, f.purchase_value, f.device_id, f.source, f.browser,
    f.sex, f.age, f.ip_address, f.class, t.feature, t.coefficient,
    CASE
      WHEN t.feature IS NULL OR t.feature = 'intercept' THEN NULL
      WHEN t.feature = 'purchase_value' THEN f.purchase_value
      WHEN t.feature = 'age' THEN f.age
      WHEN t.feature = 'time_since_signup' THEN f.time_since_signup
      WHEN t.feature = 'hour_of_day' THEN f.hour_of_day
      WHEN t.feature = 'day_of_week' THEN f.day_of_week
      WHEN t.feature = 'txn_count_24h' THEN f.txn_count_24h
      WHEN starts_with(t.feature, 'source_') THEN CASE WHEN f.source = substr(t.feature, 8) THEN 1.0 ELSE 0.0 END
      WHEN starts_with(t.feature, 'browser_') THEN CASE WHEN f.browser = substr(t.feature, 9) THEN 1.0 ELSE 0.0 END
      WHEN starts_with(t.feature, 'sex_') THEN CASE WHEN f.sex = substr(t.feature, 5) THEN 1.0 ELSE 0.0 END
      WHEN starts_with(t.feature, 'country_') THEN CASE WHEN f.country = substr(t.feature, 9) THEN 1.0 ELSE 0.0 END
      ELSE 0.0
    END AS feature_value
  FROM feats f CROSS JOIN models m LEFT JOIN terms t ON t.model_name = m.model_name
),
scored AS (
  SELECT model_name, user_id, signup_time, purchase_time, purchase_value, device_id, source, browser, sex, age,
    ip_address, class, class AS label,
    coalesce(sum(CASE WHEN feature = 'intercept' THEN coefficient END), 0.0)
      + coalesce(sum(CASE WHEN feature <> 'intercept' THEN coefficient * feature_value END), 0.0) AS margin
  FROM term_values
  GROUP BY model_name, user_id, signup_time, purchase_time, purchase_value, device_id, source, browser, sex, age,
    ip_address, class
),
scores AS (
  SELECT *, 1.0 / (1.0 + exp(-margin)) AS score, CASE WHEN 1.0 / (1.0 + exp(-margin)) >= 0.5 THEN 1 ELSE 0 END AS prediction
  FROM scored
)
