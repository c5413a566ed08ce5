-- Monthly series per company, division and department, from literal definitions.
WITH b AS (
  SELECT company, division, department,
    CAST(date_trunc('month', MIN(hire_date)) AS DATE) AS first_month,
    CAST(date_trunc('month', COALESCE(MAX(departure_date), MAX(hire_date))) AS DATE) AS last_month
  FROM roster GROUP BY company, division, department
), spine AS (
  SELECT company, division, department, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM b WHERE first_month <= last_month
), h AS (
  SELECT company, division, department, CAST(date_trunc('month', hire_date) AS DATE) AS month, COUNT(*) AS n FROM roster GROUP BY ALL
), d AS (
  SELECT company, division, department, CAST(date_trunc('month', departure_date) AS DATE) AS month, COUNT(*) AS n
  FROM roster WHERE departure_date IS NOT NULL GROUP BY ALL
), hc AS (
  SELECT s.company, s.division, s.department, s.month, COUNT(r.hire_date) AS headcount
  FROM spine s LEFT JOIN roster r
    ON r.company IS NOT DISTINCT FROM s.company AND r.division IS NOT DISTINCT FROM s.division
   AND r.department IS NOT DISTINCT FROM s.department AND r.hire_date <= s.month
   AND (r.departure_date IS NULL OR r.departure_date > s.month)
  GROUP BY ALL
)
SELECT s.company, s.division, s.department, s.month,
  CAST(COALESCE(h.n, 0) AS BIGINT) AS hires, CAST(COALESCE(d.n, 0) AS BIGINT) AS departures,
  CAST(COALESCE(h.n, 0) - COALESCE(d.n, 0) AS BIGINT) AS net_hires, CAST(hc.headcount AS BIGINT) AS headcount,
  CASE WHEN hc.headcount = 0 THEN NULL ELSE CAST(COALESCE(d.n, 0) AS DOUBLE) / hc.headcount * 100 END AS turnover_rate
FROM spine s
LEFT JOIN h ON h.company IS NOT DISTINCT FROM s.company AND h.division IS NOT DISTINCT FROM s.division AND h.department IS NOT DISTINCT FROM s.department AND h.month = s.month
LEFT JOIN d ON d.company IS NOT DISTINCT FROM s.company AND d.division IS NOT DISTINCT FROM s.division AND d.department IS NOT DISTINCT FROM s.department AND d.month = s.month
JOIN hc ON hc.company IS NOT DISTINCT FROM s.company AND hc.division IS NOT DISTINCT FROM s.division AND hc.department IS NOT DISTINCT FROM s.department AND hc.month = s.month
