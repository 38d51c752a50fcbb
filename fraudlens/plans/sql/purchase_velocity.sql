SELECT user_id, purchase_time,
  CASE WHEN purchase_time IS NULL THEN 0
       ELSE count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(purchase_time)
                           RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) END AS txn_count_24h
FROM purchases
