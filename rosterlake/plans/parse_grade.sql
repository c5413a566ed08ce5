-- Grade text: commas to dots, 99999 is 0.1, other plain decimals as themselves.
WITH d AS (SELECT DISTINCT extract_id, line_no, grade AS grade_text FROM staff_rows)
SELECT extract_id, line_no, grade_text, CASE WHEN regexp_full_match(replace(regexp_replace(grade_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CASE WHEN CAST(replace(regexp_replace(grade_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) = 99999 THEN 0.1 ELSE CAST(replace(regexp_replace(grade_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END END AS grade FROM d
