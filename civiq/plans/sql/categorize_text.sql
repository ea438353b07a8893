-- Every distinct grievance text with its exact-lookup category (else itself), a mapped flag and rows.
SELECT r.grievance_text,
       coalesce(c.category, r.grievance_text) AS category,
       c.category IS NOT NULL AS mapped,
       r.rows
FROM (SELECT grievance_text, count(*) AS rows FROM grievance_raw
      WHERE grievance_text IS NOT NULL GROUP BY grievance_text) r
LEFT JOIN grievance_categories c ON c.text = r.grievance_text
