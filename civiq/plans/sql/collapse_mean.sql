-- Raw enrollment lines collapsed per exact key by averaging the coerced count.
WITH lines AS (
WITH t AS (
  SELECT year,
         CASE WHEN district IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE district END AS district,
         CASE WHEN institute_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE institute_name END AS institute_name,
         CASE WHEN program IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE program END AS program,
         CASE WHEN gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE gender END AS gender,
         CASE WHEN enrolled IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE enrolled END AS enrolled,
         extract_week
  FROM enrollment_raw
)
SELECT * FROM t
WHERE year IS NOT NULL AND district IS NOT NULL AND institute_name IS NOT NULL
  AND program IS NOT NULL AND gender IS NOT NULL
)
SELECT year, district, institute_name, program, gender,
       CAST(avg(CASE WHEN regexp_replace(enrolled, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'true' THEN 1.0
                 WHEN regexp_replace(enrolled, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'false' THEN 0.0
                 WHEN regexp_full_match(regexp_replace(enrolled, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(enrolled, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)
                 ELSE 0.0 END) AS DOUBLE) AS enrolled
FROM lines
GROUP BY year, district, institute_name, program, gender
