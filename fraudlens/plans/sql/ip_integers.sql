WITH t AS (
  SELECT DISTINCT ip_address, regexp_replace(ip_address, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s
  FROM purchases WHERE ip_address IS NOT NULL
)
SELECT ip_address,
  CASE
    WHEN regexp_full_match(s, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(s AS DOUBLE))
      THEN TRY_CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT)
    WHEN regexp_full_match(s, '\s*[+-]?\d+\s*\.\s*[+-]?\d+\s*\.\s*[+-]?\d+\s*\.\s*[+-]?\d+\s*')
      THEN TRY_CAST(TRY_CAST(regexp_replace(split_part(s, '.', 1), '\s', '', 'g') AS HUGEINT) * 16777216
                  + TRY_CAST(regexp_replace(split_part(s, '.', 2), '\s', '', 'g') AS HUGEINT) * 65536
                  + TRY_CAST(regexp_replace(split_part(s, '.', 3), '\s', '', 'g') AS HUGEINT) * 256
                  + TRY_CAST(regexp_replace(split_part(s, '.', 4), '\s', '', 'g') AS HUGEINT) AS BIGINT)
  END AS ip_int
FROM t
