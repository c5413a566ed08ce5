-- Temporal split at the earliest hire date covering 80% of the cohort.
WITH c AS (SELECT hire_date, COUNT(*) AS n FROM cohort GROUP BY hire_date),
cum AS (SELECT hire_date, SUM(n) OVER (ORDER BY hire_date) AS running, SUM(n) OVER () AS total FROM c),
cut AS (SELECT MIN(hire_date) AS cut FROM cum WHERE running >= 0.8 * total)
SELECT employee_id, hire_date, label, CASE WHEN hire_date <= cut.cut THEN 'train' ELSE 'test' END AS split, cut.cut
FROM cohort, cut
