-- Size and positive rate overall and per split.
WITH s AS (SELECT split, COUNT(*) AS rows, SUM(label) AS positives FROM split_cohort GROUP BY split),
names AS (SELECT * FROM (VALUES ('train'), ('test')) t(split)),
snap AS (SELECT MAX(snapshot_date) AS snapshot, COUNT(DISTINCT label) = 2 AS usable FROM cohort)
SELECT 'all' AS split, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COALESCE(SUM(label), 0) AS BIGINT) AS positives,
  CASE WHEN COUNT(*) > 0 THEN SUM(label) * 1.0 / COUNT(*) END AS positive_rate, (SELECT snapshot FROM snap) AS snapshot,
  COALESCE((SELECT usable FROM snap), FALSE) AS usable FROM split_cohort
UNION ALL
SELECT n.split, CAST(COALESCE(s.rows, 0) AS BIGINT), CAST(COALESCE(s.positives, 0) AS BIGINT),
  CASE WHEN COALESCE(s.rows, 0) > 0 THEN s.positives * 1.0 / s.rows END, (SELECT snapshot FROM snap), COALESCE((SELECT usable FROM snap), FALSE)
FROM names n LEFT JOIN s ON s.split = n.split
