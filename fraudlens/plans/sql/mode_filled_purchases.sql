-- with: stripped
WITH mode_device AS (SELECT device_id AS v FROM stripped WHERE device_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mode_source AS (SELECT source AS v FROM stripped WHERE source IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mode_browser AS (SELECT browser AS v FROM stripped WHERE browser IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mode_sex AS (SELECT sex AS v FROM stripped WHERE sex IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mode_ip AS (SELECT ip_address AS v FROM stripped WHERE ip_address IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT user_id, signup_time, purchase_time, purchase_value,
  coalesce(device_id, (SELECT v FROM mode_device)) AS device_id, coalesce(source, (SELECT v FROM mode_source)) AS source,
  coalesce(browser, (SELECT v FROM mode_browser)) AS browser, coalesce(sex, (SELECT v FROM mode_sex)) AS sex, age,
  coalesce(ip_address, (SELECT v FROM mode_ip)) AS ip_address, class
FROM stripped
