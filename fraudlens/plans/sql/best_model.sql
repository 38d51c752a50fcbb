-- with: stripped, cleaned, lookup, enriched, features, scored, curve
SELECT model_name, auc_pr FROM evaluation ORDER BY auc_pr DESC NULLS LAST, model_name LIMIT 1
