-- with: stripped, cleaned, lookup, enriched, features, scored, curve
SELECT model_name, score AS threshold, tp / (tp + fp) AS precision, CASE WHEN p > 0 THEN tp / p END AS recall FROM curve
