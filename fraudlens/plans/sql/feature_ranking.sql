-- with: stripped, cleaned, lookup, enriched, features, scored
WITH means AS (
  SELECT model_name, feature, avg(feature_value) AS m FROM term_values WHERE feature <> 'intercept' GROUP BY ALL
), a AS (
  SELECT v.model_name, v.feature, avg(abs(v.coefficient * (v.feature_value - m.m))) AS mean_abs_attribution
  FROM term_values v JOIN means m USING (model_name, feature) GROUP BY ALL
)
SELECT model_name, rank, feature, mean_abs_attribution FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY mean_abs_attribution DESC, feature) AS INTEGER) AS rank FROM a
) r WHERE rank <= 10
