-- with: stripped, cleaned, lookup, enriched, features, scored, curve
SELECT model_name, round(auc_pr, 4) AS auc_pr, round(f1, 4) AS f1, round(auc_roc, 4) AS roc_auc FROM evaluation
