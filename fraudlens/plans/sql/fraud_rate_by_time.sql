-- with: stripped, cleaned
SELECT 'hour_of_day' AS dimension, CAST(hour(purchase_time) AS INTEGER) AS value, count(*) AS rows, avg(class) AS fraud_rate
FROM cleaned GROUP BY 2
UNION ALL
SELECT 'day_of_week', CAST(isodow(purchase_time) - 1 AS INTEGER), count(*), avg(class) FROM cleaned GROUP BY 2
