-- Day-first date text of every distinct export line, parsed form by form.
WITH d AS (
  SELECT DISTINCT extract_id, line_no, regexp_replace(hire_date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS h, regexp_replace(departure_date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dd FROM staff_rows
), p AS (
  SELECT extract_id, line_no, CASE
      WHEN regexp_full_match(h, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(h, ' ', 1), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(h, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(h, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(h, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(substr(h, 1, 6) || CASE WHEN CAST(substr(h, 7, 2) AS INT) <= 50 THEN '20' ELSE '19' END || substr(h, 7, 2), '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match(h, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(h, '%d.%m.%Y') AS DATE)
    END AS hire_date, CASE
      WHEN regexp_full_match(dd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(dd, ' ', 1), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(dd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dd, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(dd, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(substr(dd, 1, 6) || CASE WHEN CAST(substr(dd, 7, 2) AS INT) <= 50 THEN '20' ELSE '19' END || substr(dd, 7, 2), '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match(dd, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN CAST(try_strptime(dd, '%d.%m.%Y') AS DATE)
    END AS departure_date FROM d
)
SELECT extract_id, line_no, hire_date, departure_date, hire_date IS NOT NULL AS hire_ok FROM p
