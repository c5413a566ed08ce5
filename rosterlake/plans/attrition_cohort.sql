-- Modelling cohort with label and tenure against the latest departure date.
WITH s AS (SELECT MAX(departure_date) AS snapshot FROM roster)
SELECT r.employee_id, r.company, r.contract_type, r.hire_date, s.snapshot AS snapshot_date,
  CAST(r.departure_date IS NOT NULL AND r.departure_date <= s.snapshot AS INTEGER) AS label,
  datediff('day', r.hire_date, LEAST(COALESCE(r.departure_date, s.snapshot), s.snapshot)) / 365.25 AS tenure_years,
  r.age, r.gender, r.tax_category, r.nominal_salary, r.grade, r.job_property, r.division, r.department, r.job_title, r.city,
  r.marital_status, r.education_level
FROM roster r, s WHERE r.hire_date <= s.snapshot
