-- with: stripped, cleaned, lookup, enriched, features
WITH long AS (
  SELECT class, 'purchase_value' AS variable, 40 AS bins, purchase_value AS x FROM feats
  UNION ALL SELECT class, 'age', 40, age FROM feats
  UNION ALL SELECT class, 'hours_since_signup', 50, time_since_signup / 3600.0 FROM feats
  UNION ALL SELECT class, 'txn_count_24h', 20, txn_count_24h FROM feats
), edges AS (
  SELECT variable, class, bins, count(*) AS class_rows,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM long WHERE x IS NOT NULL GROUP BY ALL
), e AS (SELECT *, (hi - lo) / bins AS width FROM edges),
binned AS (
  SELECT l.variable, l.class, least(CAST(floor((l.x - e.lo) / e.width) AS INTEGER), e.bins - 1) AS bin, count(*) AS count
  FROM long l JOIN e USING (variable, class, bins) WHERE l.x IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT variable, class, lo, width, class_rows, CAST(unnest(range(0, bins)) AS INTEGER) AS bin FROM e
)
SELECT g.variable, g.class, g.bin, g.lo + g.bin * g.width AS bin_start, g.lo + (g.bin + 1) * g.width AS bin_end,
  coalesce(b.count, 0) AS count, coalesce(b.count, 0) / (g.class_rows * g.width) AS density
FROM grid g LEFT JOIN binned b USING (variable, class, bin)
