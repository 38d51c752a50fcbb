-- with: stripped, cleaned, lookup, enriched, features
SELECT CAST(txn_count_24h AS BIGINT) AS txn_count_24h, count(*) AS rows, avg(class) AS fraud_rate
FROM feats GROUP BY 1 ORDER BY 1 LIMIT 10
