-- Raw enrollment lines with missing-value tokens as null and rows missing a key dropped.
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
