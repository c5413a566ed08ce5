-- Strict salary rule: strip, drop dots, comma to dot, plain signed decimal.
WITH d AS (SELECT DISTINCT extract_id, line_no, nominal_salary AS salary_text FROM staff_rows)
SELECT extract_id, line_no, salary_text, CASE WHEN regexp_full_match(replace(replace(regexp_replace(salary_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.', ''), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(replace(regexp_replace(salary_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.', ''), ',', '.') AS DOUBLE) END AS nominal_salary FROM d
