-- Box-plot statistics of salary per job title for the period's leavers.
WITH pop AS (
  SELECT job_title, nominal_salary AS s FROM roster
  WHERE departure_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND job_title IS NOT NULL
), q AS (
  SELECT job_title, COUNT(s) AS n, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.5) AS median, quantile_cont(s, 0.75) AS q3
  FROM pop GROUP BY job_title
)
SELECT q.job_title, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
  MIN(p.s) FILTER (WHERE p.s >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  MAX(p.s) FILTER (WHERE p.s <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CAST(COUNT(*) FILTER (WHERE p.s < q.q1 - 1.5 * (q.q3 - q.q1) OR p.s > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN pop p ON p.job_title IS NOT DISTINCT FROM q.job_title
GROUP BY q.job_title, q.n, q.q1, q.median, q.q3
