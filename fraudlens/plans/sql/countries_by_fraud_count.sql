-- with: stripped, cleaned, lookup, enriched
SELECT country, total_transactions, fraud_count, fraud_rate,
       CAST(row_number() OVER (ORDER BY fraud_count DESC, country) AS INTEGER) AS rank
FROM (SELECT country, count(*) AS total_transactions, sum(class) AS fraud_count, avg(class) AS fraud_rate
      FROM enriched GROUP BY country) s
ORDER BY fraud_count DESC, country LIMIT 15
