-- Active staff against the market range of their grade.
WITH market AS (
  SELECT CAST(trim(ref_level) AS DOUBLE) AS level, AVG(p25) AS p25, AVG(p50) AS p50, AVG(p75) AS p75
  FROM (SELECT DISTINCT * FROM market_pay WHERE p25 IS NOT NULL AND p50 IS NOT NULL AND p75 IS NOT NULL AND TRY_CAST(trim(ref_level) AS DOUBLE) IS NOT NULL)
  GROUP BY ALL
)
SELECT r.company, m.level, COUNT(*) AS employees, any_value(m.p25) AS market_p25, any_value(m.p50) AS market_p50, any_value(m.p75) AS market_p75,
  COUNT(*) FILTER (r.nominal_salary < m.p25) AS below, COUNT(*) FILTER (r.nominal_salary > m.p75) AS above,
  median(r.nominal_salary / NULLIF(m.p50, 0)) AS median_ratio, COALESCE(SUM(m.p25 - r.nominal_salary) FILTER (r.nominal_salary < m.p25), 0) AS raise_cost
FROM roster r JOIN market m ON r.grade = m.level
WHERE r.departure_date IS NULL AND r.nominal_salary IS NOT NULL GROUP BY r.company, m.level
