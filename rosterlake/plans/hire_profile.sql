-- Profile of the period's hires per job title.
WITH pop AS (SELECT * FROM roster WHERE hire_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND job_title IS NOT NULL),
g AS (
  SELECT job_title, COUNT(*) AS cnt, AVG(nominal_salary) AS mean_salary FROM pop GROUP BY job_title
), mg AS (
  SELECT job_title, arg_min(grade, (-n, grade)) AS modal_grade FROM (SELECT job_title, grade, COUNT(*) AS n FROM pop WHERE grade IS NOT NULL GROUP BY ALL) GROUP BY job_title
), mc AS (
  SELECT job_title, arg_min(v, (-n, v COLLATE "binary")) AS modal_job_property FROM (SELECT job_title, job_property AS v, COUNT(*) AS n FROM pop WHERE job_property IS NOT NULL GROUP BY ALL) GROUP BY job_title
)
SELECT g.job_title, CAST(g.cnt AS BIGINT) AS count, g.cnt / 12.0 AS monthly_rate, g.mean_salary, mg.modal_grade, mc.modal_job_property,
  g.cnt * 100.0 / SUM(g.cnt) OVER () AS share_pct, g.cnt * COALESCE(g.mean_salary, 0) AS cost_index
FROM g LEFT JOIN mg ON mg.job_title = g.job_title LEFT JOIN mc ON mc.job_title = g.job_title
