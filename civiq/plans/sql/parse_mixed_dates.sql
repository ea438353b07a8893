-- Every distinct non-null submission date parsed under the ordered date patterns.
-- DuckDB's strptime tolerates white space at the ends, which the patterns do not.
WITH d AS (SELECT DISTINCT submission_date AS raw FROM grievance_raw WHERE submission_date IS NOT NULL),
p AS (
  SELECT raw,
         CASE WHEN NOT regexp_matches(raw, '^\s|\s$') THEN coalesce(try_strptime(raw, '%Y-%m-%d'), try_strptime(raw, '%Y/%m/%d'), try_strptime(raw, '%m/%d/%Y'), try_strptime(raw, '%d/%m/%Y'), try_strptime(raw, '%m-%d-%Y'), try_strptime(raw, '%d-%m-%Y'), try_strptime(raw, '%d %b %Y'), try_strptime(raw, '%d %B %Y'), try_strptime(raw, '%d-%b-%Y'), try_strptime(raw, '%d-%B-%Y'), try_strptime(raw, '%B %d, %Y'), try_strptime(raw, '%b %d, %Y'), try_strptime(raw, '%Y-%m-%d %H:%M:%S'), try_strptime(raw, '%Y-%m-%dT%H:%M:%S')) END AS parsed
  FROM d
)
SELECT raw, CAST(parsed AS TIMESTAMP) AS parsed, CAST(year(parsed) AS INTEGER) AS year,
       parsed IS NOT NULL AS ok
FROM p
