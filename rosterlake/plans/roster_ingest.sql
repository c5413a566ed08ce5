-- Canonical roster, written directly from the cleaning rules: one row per
-- employee id (blank ids form one NULL id), first line in file order among
-- lines with a valid hire date.  DuckDB dialect.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY exported_at, extract_id, line_no) AS rn
  FROM cleaned_lines WHERE hire_date IS NOT NULL
)
SELECT employee_id, first_name, last_name, company, division, department, job_title, job_property,
  hire_date, departure_date, departure_type, nominal_salary, grade, age, gender, tax_category,
  city, marital_status, education_level, contract_type, extract_id, line_no
FROM ranked WHERE rn = 1
