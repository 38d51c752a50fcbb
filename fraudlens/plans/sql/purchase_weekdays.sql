SELECT user_id, signup_time, purchase_time, CAST(isodow(purchase_time) - 1 AS INTEGER) AS day_of_week FROM purchases
