-- with: stripped, cleaned, lookup, enriched, features, scored, curve
SELECT model_name, score AS threshold, CASE WHEN n > 0 THEN fp / n END AS fpr, CASE WHEN p > 0 THEN tp / p END AS tpr FROM curve
