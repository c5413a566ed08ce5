-- Engineered numeric inputs per cohort employee.
SELECT employee_id, CASE WHEN nominal_salary > -1 THEN ln(1 + nominal_salary) END AS log_salary,
  ln(1 + greatest(tenure_years, 0)) AS log_tenure, age - tenure_years AS age_at_hire,
  CASE WHEN job_property = 'ADMINISTRATIVE' THEN 1 ELSE 0 END AS is_admin
FROM cohort
