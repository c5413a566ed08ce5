-- Training vocabulary with values under 1% of rows folded.
WITH c AS (SELECT c.*, s.split FROM cohort c JOIN split_cohort s ON s.employee_id IS NOT DISTINCT FROM c.employee_id),
tr AS (SELECT * FROM c WHERE split = 'train'),
v AS (
  SELECT 'division' AS "column", division AS value FROM tr UNION ALL SELECT 'department', department FROM tr
  UNION ALL SELECT 'job_title', job_title FROM tr UNION ALL SELECT 'city', city FROM tr
  UNION ALL SELECT 'marital_status', marital_status FROM tr UNION ALL SELECT 'education_level', education_level FROM tr
),
vocab AS (SELECT "column", value, COUNT(*) AS rows, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM tr) AS share FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, rows, share, share >= 0.01 AS kept, CASE WHEN share >= 0.01 THEN value ELSE '__OTHER__' END AS folded_value FROM vocab
