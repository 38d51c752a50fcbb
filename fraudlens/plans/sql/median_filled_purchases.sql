WITH m AS (SELECT median(purchase_value::DOUBLE) AS mv, median(age::DOUBLE) AS ma, median(class::DOUBLE) AS mc FROM purchases)
SELECT user_id, signup_time, purchase_time, coalesce(purchase_value, mv) AS purchase_value, device_id, source, browser,
       sex, coalesce(age::DOUBLE, ma) AS age, ip_address, coalesce(class::DOUBLE, mc) AS class
FROM purchases, m
