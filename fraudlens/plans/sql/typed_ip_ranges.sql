SELECT TRY_CAST(trunc(lower_bound_ip_address) AS BIGINT) AS lower_bound_ip_address, upper_bound_ip_address, country
FROM ip_ranges
