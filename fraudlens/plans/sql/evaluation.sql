-- with: stripped, cleaned, lookup, enriched, features, scored, curve
SELECT * FROM evaluation
