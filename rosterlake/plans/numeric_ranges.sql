-- Salary and age ranges with fixed fallbacks, truncated toward zero.
WITH s AS (
  SELECT CASE WHEN nominal_salary < 90 THEN nominal_salary * 26 ELSE nominal_salary END AS v FROM roster WHERE nominal_salary IS NOT NULL
), sv AS (SELECT v FROM s WHERE v > 0),
a AS (SELECT CAST(age AS DOUBLE) AS v FROM roster WHERE age > 16)
SELECT 'salary' AS measure,
  CAST(COALESCE(trunc(greatest(600, (SELECT quantile_cont(v, 0.05) FROM sv))), 800) AS BIGINT) AS low,
  CAST(COALESCE(trunc(greatest(4000, (SELECT quantile_cont(v, 0.95) FROM sv))), 4000) AS BIGINT) AS high,
  CAST(COALESCE(trunc((SELECT quantile_cont(v, 0.5) FROM sv)), 1500) AS BIGINT) AS mid
UNION ALL
SELECT 'age',
  CAST(COALESCE(trunc((SELECT quantile_cont(v, 0.05) FROM a)), 20) AS BIGINT),
  CAST(COALESCE(trunc((SELECT quantile_cont(v, 0.95) FROM a)), 60) AS BIGINT),
  CAST(COALESCE(trunc((SELECT quantile_cont(v, 0.5) FROM a)), 35) AS BIGINT)
