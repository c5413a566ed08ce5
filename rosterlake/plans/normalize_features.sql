-- z-scores of numeric inputs with training-row mean and population sd.
WITH c AS (
  SELECT c.*, s.split, CASE WHEN nominal_salary > -1 THEN ln(1 + nominal_salary) END AS log_salary,
    ln(1 + greatest(tenure_years, 0)) AS log_tenure, age - tenure_years AS age_at_hire
  FROM cohort c JOIN split_cohort s ON s.employee_id IS NOT DISTINCT FROM c.employee_id
), l AS (
  SELECT employee_id, split, 'age' AS feature, CAST(age AS DOUBLE) AS x FROM c UNION ALL SELECT employee_id, split, 'gender', gender FROM c
  UNION ALL SELECT employee_id, split, 'tax_category', tax_category FROM c UNION ALL SELECT employee_id, split, 'grade', grade FROM c
  UNION ALL SELECT employee_id, split, 'tenure_years', tenure_years FROM c UNION ALL SELECT employee_id, split, 'log_salary', log_salary FROM c
  UNION ALL SELECT employee_id, split, 'log_tenure', log_tenure FROM c UNION ALL SELECT employee_id, split, 'age_at_hire', age_at_hire FROM c
), st AS (SELECT feature, AVG(x) AS m, stddev_pop(x) AS sd FROM l WHERE split = 'train' GROUP BY feature)
SELECT l.employee_id, l.feature, CASE WHEN l.x IS NULL THEN NULL WHEN st.sd = 0 THEN 0.0 ELSE (l.x - st.m) / st.sd END AS z
FROM l JOIN st ON st.feature = l.feature
