-- Lenient money rule.
WITH d AS (SELECT DISTINCT extract_id, line_no, nominal_salary AS salary_text, regexp_replace(nominal_salary, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM staff_rows),
k AS (
  SELECT *, regexp_replace(replace(regexp_replace(s, '[\x{20AC}\x{A0}.]', '', 'g'), ',', '.'), '[^0-9.-]', '', 'g') AS kept FROM d
)
SELECT extract_id, line_no, salary_text,
  CASE WHEN s IS NULL OR s = '' OR s = '-' OR lower(s) IN ('nan', 'none') THEN NULL
       WHEN regexp_full_match(kept, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(kept AS DOUBLE) END AS amount
FROM k
