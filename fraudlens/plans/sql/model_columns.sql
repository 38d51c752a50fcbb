-- with: stripped, cleaned, lookup, enriched
SELECT purchase_value, source, browser, sex, age, country, class AS label FROM enriched
