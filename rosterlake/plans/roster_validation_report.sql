-- Per export file: lines, repeats and defect counts over distinct lines.
WITH dl AS (
  SELECT extract_id, line_no, COUNT(*) AS copies, ANY_VALUE(registry_number) AS reg, ANY_VALUE(regexp_replace(hire_date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS h,
    ANY_VALUE(regexp_replace(departure_date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS dd, ANY_VALUE(regexp_replace(nominal_salary, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s, ANY_VALUE(regexp_replace(grade, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS g
  FROM staff_rows GROUP BY extract_id, line_no
), p AS (
  SELECT *, CASE
      WHEN regexp_full_match(h, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(h, ' ', 1), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(h, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(h, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(h, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(substr(h, 1, 6) || CASE WHEN CAST(substr(h, 7, 2) AS INT) <= 50 THEN '20' ELSE '19' END || substr(h, 7, 2), '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match(h, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(h, '%d.%m.%Y') AS DATE)
    END AS hd, CASE
      WHEN regexp_full_match(dd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(dd, ' ', 1), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(dd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dd, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(dd, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(substr(dd, 1, 6) || CASE WHEN CAST(substr(dd, 7, 2) AS INT) <= 50 THEN '20' ELSE '19' END || substr(dd, 7, 2), '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match(dd, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(dd, '%d.%m.%Y') AS DATE)
    END AS dep, CASE WHEN regexp_full_match(replace(replace(s, '.', ''), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(replace(s, '.', ''), ',', '.') AS DOUBLE) END AS sal, CASE WHEN regexp_full_match(replace(g, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CASE WHEN CAST(replace(g, ',', '.') AS DOUBLE) = 99999 THEN 0.1 ELSE CAST(replace(g, ',', '.') AS DOUBLE) END END AS gr FROM dl
), agg AS (
  SELECT extract_id, SUM(copies) AS lines, SUM(copies) - COUNT(*) AS repeated_lines,
    COUNT(*) FILTER (WHERE hd IS NULL) AS no_hire_date,
    COUNT(*) FILTER (WHERE s IS NOT NULL AND s <> '' AND sal IS NULL) AS bad_salary,
    COUNT(*) FILTER (WHERE g IS NOT NULL AND g <> '' AND gr IS NULL) AS bad_grade,
    COUNT(*) FILTER (WHERE hd IS NOT NULL AND dep IS NOT NULL AND dep < hd) AS reversed,
    COUNT(*) FILTER (WHERE reg IS NULL OR regexp_replace(reg, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS no_registry
  FROM p GROUP BY extract_id
)
SELECT f.extract_id, f.file_name,
  CAST(COALESCE(a.lines, 0) AS BIGINT) AS lines, CAST(COALESCE(a.repeated_lines, 0) AS BIGINT) AS repeated_lines,
  CAST(COALESCE(a.no_hire_date, 0) AS BIGINT) AS no_hire_date, CAST(COALESCE(a.bad_salary, 0) AS BIGINT) AS bad_salary,
  CAST(COALESCE(a.bad_grade, 0) AS BIGINT) AS bad_grade, CAST(COALESCE(a.reversed, 0) AS BIGINT) AS reversed,
  CAST(COALESCE(a.no_registry, 0) AS BIGINT) AS no_registry,
  f.received_at > f.exported_at + INTERVAL 24 HOUR AS late
FROM extract_files f LEFT JOIN agg a ON f.extract_id = a.extract_id
