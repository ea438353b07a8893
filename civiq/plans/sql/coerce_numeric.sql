-- Every distinct typed enrollment count with its number (0 for junk) and its row count.
WITH t AS (
  SELECT enrolled AS raw,
         regexp_replace(enrolled, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v
  FROM enrollment_raw
)
SELECT raw,
       CASE WHEN v = 'true' THEN 1.0
            WHEN v = 'false' THEN 0.0
            WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE)
            ELSE 0.0 END AS value,
       count(*) AS rows
FROM t
GROUP BY raw, v
