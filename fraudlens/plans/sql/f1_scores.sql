-- with: stripped, cleaned, lookup, enriched, features, scored, curve
SELECT model_name, f1 FROM evaluation
