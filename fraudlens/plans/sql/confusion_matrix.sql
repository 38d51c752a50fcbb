-- with: stripped, cleaned, lookup, enriched, features, scored, curve
SELECT model_name, tn, fp, fn, tp FROM confusion
