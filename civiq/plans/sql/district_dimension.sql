-- The district dimension: the latest page's non-empty 'velantra' list, then two appended names.
WITH pages AS (
  SELECT page_id, fetched_at,
         regexp_extract(html, '(?is)<a\s[^>]*?\bname\s*=\s*["'']velantra["''][^>]*>.*?<ul\b[^>]*>(.*?)</ul\s*>', 1) AS body
  FROM district_pages
),
items AS (
  SELECT page_id, fetched_at,
         list_filter(list_transform(regexp_extract_all(body, '(?is)<li\b[^>]*>([^<]*)', 1),
                                    lambda x: replace(regexp_replace(replace(x, ' - ', ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), chr(10), ' ')), lambda x: x <> '') AS names
  FROM pages
),
chosen AS (
  SELECT list_concat(names, ['Sarvanagar', 'Ketrapol']) AS names
  FROM items WHERE len(names) > 0
  ORDER BY fetched_at DESC, page_id DESC
  LIMIT 1
),
numbered AS (
  SELECT names, unnest(generate_series(1, len(names))) AS i FROM chosen
)
SELECT printf('%04d', i) AS did, names[i] AS name FROM numbered
