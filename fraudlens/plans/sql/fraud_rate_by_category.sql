-- with: stripped, cleaned
SELECT 'source' AS column_name, source AS value, count(*) AS rows, avg(class) AS fraud_rate FROM cleaned GROUP BY source
UNION ALL
SELECT 'browser', browser, count(*), avg(class) FROM cleaned GROUP BY browser
UNION ALL
SELECT 'sex', sex, count(*), avg(class) FROM cleaned GROUP BY sex
