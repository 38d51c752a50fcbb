ranges AS (
  SELECT lo, hi, country FROM (
    SELECT TRY_CAST(trunc(lower_bound_ip_address) AS BIGINT) AS lo, upper_bound_ip_address AS hi, country,
           row_number() OVER (PARTITION BY TRY_CAST(trunc(lower_bound_ip_address) AS BIGINT)
                              ORDER BY upper_bound_ip_address DESC, country DESC NULLS LAST) AS rn
    FROM ip_ranges WHERE lower_bound_ip_address IS NOT NULL
  ) r WHERE rn = 1
)
