-- Choices per level of the cascading filter with every choice left at (All).
WITH v AS (
  SELECT 'company' AS level, company AS value FROM roster UNION
  SELECT 'division', division FROM roster UNION
  SELECT 'department', department FROM roster UNION
  SELECT 'job_title', job_title FROM roster UNION
  SELECT 'job_property', job_property FROM roster UNION
  SELECT 'departure_type', departure_type FROM roster WHERE departure_date IS NOT NULL
)
SELECT level, value, CAST(ROW_NUMBER() OVER (PARTITION BY level ORDER BY value COLLATE "binary") AS INTEGER) AS rank
FROM v WHERE value IS NOT NULL
