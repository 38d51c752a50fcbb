-- with: stripped, cleaned, lookup, enriched
SELECT user_id, signup_time, purchase_time, purchase_value, device_id, source, browser, sex, age, ip_address, class,
  coalesce(CASE WHEN epoch_us(purchase_time) - epoch_us(signup_time) < 0 THEN 0.0
       ELSE (epoch_us(purchase_time) - epoch_us(signup_time)) / 1000000.0 END < 1800, false) AS fast_signup,
  count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(purchase_time) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) >= 3 AS burst,
  hour(purchase_time) <= 4 AS night,
  CAST((coalesce(CASE WHEN epoch_us(purchase_time) - epoch_us(signup_time) < 0 THEN 0.0
       ELSE (epoch_us(purchase_time) - epoch_us(signup_time)) / 1000000.0 END < 1800, false))::INT
   + (count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(purchase_time) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) >= 3)::INT
   + (hour(purchase_time) <= 4)::INT AS INTEGER) AS rules_hit
FROM enriched
