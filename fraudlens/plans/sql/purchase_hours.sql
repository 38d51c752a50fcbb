SELECT user_id, signup_time, purchase_time, CAST(hour(purchase_time) AS INTEGER) AS hour_of_day FROM purchases
