-- with: stripped, cleaned
WITH c AS (
  SELECT 'source' AS column_name, source AS value, count(*) AS count FROM cleaned GROUP BY source
  UNION ALL SELECT 'browser', browser, count(*) FROM cleaned GROUP BY browser
  UNION ALL SELECT 'sex', sex, count(*) FROM cleaned GROUP BY sex
)
SELECT column_name, rank, value, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank FROM c
) r WHERE rank <= 8
