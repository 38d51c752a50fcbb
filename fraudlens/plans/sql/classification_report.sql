-- with: stripped, cleaned, lookup, enriched, features, scored, curve
WITH r AS (
  SELECT model_name, tn, fp, fn, tp, tn + fp + fn + tp AS n,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1
  FROM confusion
), g AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1, tn + fp AS s0, fn + tp AS s1
  FROM r
)
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM g
UNION ALL SELECT model_name, '1', p1, r1, f1, s1 FROM g
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tn + tp) / n ELSE 0.0 END, n FROM g
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM g
UNION ALL SELECT model_name, 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0.0 END,
  CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0.0 END, CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0.0 END, n FROM g
