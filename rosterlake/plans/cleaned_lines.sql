-- Every export line, typed and cleaned, with its file's export time.  DuckDB dialect.
WITH stripped AS (
  SELECT s.extract_id, s.line_no, f.exported_at,
    regexp_replace(registry_number, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS registry_number,
    regexp_replace(first_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS first_name,
    regexp_replace(last_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS last_name,
    regexp_replace(company, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company,
    regexp_replace(division, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS division,
    regexp_replace(department, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS department,
    regexp_replace(job_title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS job_title,
    regexp_replace(job_property, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS job_property,
    regexp_replace(hire_date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS hire_text,
    regexp_replace(departure_date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS departure_text,
    regexp_replace(departure_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS departure_type,
    regexp_replace(nominal_salary, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS salary_text,
    regexp_replace(grade, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS grade_text,
    regexp_replace(age, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS age_text,
    regexp_replace(gender, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS gender_text,
    regexp_replace(tax_category, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tax_text,
    regexp_replace(city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS city,
    regexp_replace(marital_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS marital_status,
    regexp_replace(education_level, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS education_level,
    regexp_replace(contract_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS contract_type
  FROM staff_rows s LEFT JOIN extract_files f ON s.extract_id = f.extract_id
), typed AS (
  SELECT extract_id, line_no, exported_at,
    NULLIF(registry_number, '') AS employee_id,
    NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
    NULLIF(company, '') AS company, NULLIF(division, '') AS division,
    NULLIF(department, '') AS department, NULLIF(job_title, '') AS job_title,
    NULLIF(job_property, '') AS job_property,
    CASE
      WHEN regexp_full_match(hire_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(hire_text, ' ', 1), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(hire_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(hire_text, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(hire_text, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(substr(hire_text, 1, 6) || CASE WHEN CAST(substr(hire_text, 7, 2) AS INT) <= 50 THEN '20' ELSE '19' END || substr(hire_text, 7, 2), '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match(hire_text, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(hire_text, '%d.%m.%Y') AS DATE)
    END AS hire_date,
    CASE
      WHEN regexp_full_match(departure_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(departure_text, ' ', 1), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(departure_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(departure_text, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(departure_text, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(substr(departure_text, 1, 6) || CASE WHEN CAST(substr(departure_text, 7, 2) AS INT) <= 50 THEN '20' ELSE '19' END || substr(departure_text, 7, 2), '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match(departure_text, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(departure_text, '%d.%m.%Y') AS DATE)
    END AS departure_date,
    NULLIF(departure_type, '') AS departure_type,
    CASE WHEN regexp_full_match(replace(replace(salary_text, '.', ''), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
      THEN CAST(replace(replace(salary_text, '.', ''), ',', '.') AS DOUBLE) END AS raw_salary,
    CASE WHEN regexp_full_match(replace(grade_text, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
      THEN CASE WHEN CAST(replace(grade_text, ',', '.') AS DOUBLE) = 99999 THEN 0.1 ELSE CAST(replace(grade_text, ',', '.') AS DOUBLE) END END AS grade,
    CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(age_text, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(gender_text, '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(gender_text, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS gender,
    CASE WHEN regexp_full_match(tax_text, '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST(regexp_extract(tax_text, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS tax_category,
    NULLIF(city, '') AS city, NULLIF(marital_status, '') AS marital_status,
    NULLIF(education_level, '') AS education_level, NULLIF(contract_type, '') AS contract_type
  FROM stripped
)
SELECT t.*,
    CASE WHEN r.company IS NOT NULL AND t.raw_salary < r.salary_threshold
      THEN t.raw_salary * r.salary_multiplier ELSE t.raw_salary END AS nominal_salary
  FROM typed t LEFT JOIN (SELECT * FROM company_rules WHERE daily_wage_rule) r ON t.company = r.company
