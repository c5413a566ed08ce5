-- Long-form indicators of every cohort employee against the training vocabulary.
WITH c AS (SELECT c.*, s.split FROM cohort c JOIN split_cohort s ON s.employee_id IS NOT DISTINCT FROM c.employee_id),
tr AS (SELECT * FROM c WHERE split = 'train'),
v AS (
  SELECT 'division' AS "column", division AS value FROM tr UNION ALL SELECT 'department', department FROM tr
  UNION ALL SELECT 'job_title', job_title FROM tr UNION ALL SELECT 'city', city FROM tr
  UNION ALL SELECT 'marital_status', marital_status FROM tr UNION ALL SELECT 'education_level', education_level FROM tr
),
vocab AS (SELECT "column", value, COUNT(*) AS rows, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM tr) AS share FROM v WHERE value IS NOT NULL GROUP BY ALL),
allv AS (
  SELECT employee_id, 'division' AS "column", division AS value FROM c UNION ALL SELECT employee_id, 'department', department FROM c
  UNION ALL SELECT employee_id, 'job_title', job_title FROM c UNION ALL SELECT employee_id, 'city', city FROM c
  UNION ALL SELECT employee_id, 'marital_status', marital_status FROM c UNION ALL SELECT employee_id, 'education_level', education_level FROM c
)
SELECT a.employee_id, a."column" || '_' || CASE WHEN v.share >= 0.01 THEN v.value ELSE '__OTHER__' END AS feature, 1 AS indicator
FROM allv a JOIN vocab v ON v."column" = a."column" AND v.value = a.value
