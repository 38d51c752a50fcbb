-- with: stripped, cleaned, lookup, enriched, features, scored
SELECT model_name, user_id, signup_time, purchase_time, purchase_value, device_id, source, browser, sex, age,
  ip_address, class, label, margin, score, prediction FROM scores
