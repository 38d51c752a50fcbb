SELECT user_id, signup_time, purchase_time,
  CASE WHEN epoch_us(purchase_time) - epoch_us(signup_time) < 0 THEN 0.0
       ELSE (epoch_us(purchase_time) - epoch_us(signup_time)) / 1000000.0 END AS time_since_signup
FROM purchases
