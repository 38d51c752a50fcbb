feats AS (
  SELECT e.*,
    CASE WHEN epoch_us(purchase_time) - epoch_us(signup_time) < 0 THEN 0.0
         ELSE (epoch_us(purchase_time) - epoch_us(signup_time)) / 1000000.0 END AS time_since_signup,
    CAST(hour(purchase_time) AS DOUBLE) AS hour_of_day,
    CAST(isodow(purchase_time) - 1 AS DOUBLE) AS day_of_week,
    CAST(count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(purchase_time)
                        RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS DOUBLE) AS txn_count_24h
  FROM enriched e
)
