-- with: stripped, cleaned
WITH c AS (SELECT class, count(*) AS n FROM cleaned GROUP BY class)
SELECT class, n AS count,
  round((SELECT max(n) FROM c WHERE class IS NOT NULL)::DOUBLE / (SELECT min(n) FROM c WHERE class IS NOT NULL), 2) AS imbalance_ratio,
  round(100.0 * (SELECT coalesce(sum(n), 0) FROM c WHERE class = 1) / (SELECT sum(n) FROM c), 3) AS fraud_pct
FROM c WHERE class IS NOT NULL
