-- Header names per file and position, normalised and mapped to canonical names.
WITH h AS (
  SELECT extract_id, CAST(pos AS INTEGER) AS position, parts[pos] AS raw_header
  FROM (SELECT extract_id, string_split(header_line, separator) AS parts FROM extract_files),
       LATERAL (SELECT unnest(generate_series(1, len(parts))) AS pos)
), n AS (
  SELECT *, lower(replace(regexp_replace(replace(raw_header, chr(65279), ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '_')) AS normalized FROM h
), m AS (
  SELECT n.*, a.canonical_name AS alias_name,
    MIN(CASE WHEN contains(normalized, 'nominal') AND contains(normalized, 'sal') THEN position END) OVER (PARTITION BY extract_id) AS first_salary,
    MIN(CASE WHEN contains(normalized, 'grade') THEN position END) OVER (PARTITION BY extract_id) AS first_grade
  FROM n LEFT JOIN column_aliases a ON a.raw_header = n.normalized
)
SELECT extract_id, position, raw_header, normalized,
  CASE WHEN alias_name IS NOT NULL THEN alias_name WHEN position = first_salary THEN 'nominal_salary'
       WHEN position = first_grade THEN 'grade' END AS canonical_name
FROM m
