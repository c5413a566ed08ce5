-- Strict salary, multiplied for companies that report daily wages when below their threshold.
WITH d AS (
  SELECT DISTINCT extract_id, line_no, NULLIF(regexp_replace(company, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS company, CASE WHEN regexp_full_match(replace(replace(regexp_replace(nominal_salary, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.', ''), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(replace(regexp_replace(nominal_salary, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.', ''), ',', '.') AS DOUBLE) END AS s FROM staff_rows
)
SELECT d.extract_id, d.line_no, d.company,
  CASE WHEN r.company IS NOT NULL AND d.s < r.salary_threshold THEN d.s * r.salary_multiplier ELSE d.s END AS nominal_salary,
  COALESCE(r.company IS NOT NULL AND d.s < r.salary_threshold, FALSE) AS rescaled
FROM d LEFT JOIN (SELECT * FROM company_rules WHERE daily_wage_rule) r ON d.company = r.company
