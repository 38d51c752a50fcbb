-- with: stripped, cleaned, lookup, enriched
SELECT country, count(*) AS total_transactions, sum(class) AS fraud_count, avg(class) AS fraud_rate
FROM enriched GROUP BY country
