medians AS (
  SELECT median(purchase_value::DOUBLE) AS mv, median(age::DOUBLE) AS ma, median(class::DOUBLE) AS mc FROM stripped
),
mode_device AS (SELECT device_id AS v FROM stripped WHERE device_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mode_source AS (SELECT source AS v FROM stripped WHERE source IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mode_browser AS (SELECT browser AS v FROM stripped WHERE browser IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mode_sex AS (SELECT sex AS v FROM stripped WHERE sex IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mode_ip AS (SELECT ip_address AS v FROM stripped WHERE ip_address IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
cleaned AS (
  SELECT DISTINCT * FROM (
    SELECT user_id, signup_time, purchase_time,
      coalesce(purchase_value::DOUBLE, (SELECT mv FROM medians)) AS purchase_value,
      coalesce(device_id, (SELECT v FROM mode_device)) AS device_id,
      coalesce(source, (SELECT v FROM mode_source)) AS source,
      coalesce(browser, (SELECT v FROM mode_browser)) AS browser,
      coalesce(sex, (SELECT v FROM mode_sex)) AS sex,
      coalesce(age::DOUBLE, (SELECT ma FROM medians)) AS age,
      coalesce(ip_address, (SELECT v FROM mode_ip)) AS ip_address,
      coalesce(class::DOUBLE, (SELECT mc FROM medians)) AS class
    FROM stripped
  ) f
  WHERE user_id IS NOT NULL AND signup_time IS NOT NULL AND purchase_time IS NOT NULL
    AND purchase_value IS NOT NULL AND device_id IS NOT NULL AND source IS NOT NULL AND browser IS NOT NULL
    AND sex IS NOT NULL AND age IS NOT NULL AND ip_address IS NOT NULL AND class IS NOT NULL
)
