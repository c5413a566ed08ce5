-- Box-plot statistics of salary per population and job property.
WITH pop AS (
  SELECT 'hires' AS population, job_property, nominal_salary AS s FROM roster WHERE hire_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
  UNION ALL SELECT 'leavers', job_property, nominal_salary FROM roster WHERE departure_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
  UNION ALL SELECT 'active', job_property, nominal_salary FROM roster WHERE hire_date <= DATE '2026-06-30' AND (departure_date IS NULL OR departure_date > DATE '2026-06-30')
), q AS (
  SELECT population, job_property, COUNT(s) AS n, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.5) AS median, quantile_cont(s, 0.75) AS q3
  FROM pop GROUP BY population, job_property
)
SELECT q.population, q.job_property, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
  MIN(p.s) FILTER (WHERE p.s >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  MAX(p.s) FILTER (WHERE p.s <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CAST(COUNT(*) FILTER (WHERE p.s < q.q1 - 1.5 * (q.q3 - q.q1) OR p.s > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN pop p ON p.population IS NOT DISTINCT FROM q.population AND p.job_property IS NOT DISTINCT FROM q.job_property
GROUP BY q.population, q.job_property, q.n, q.q1, q.median, q.q3
