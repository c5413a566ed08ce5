-- Versions of each employee over all export files: the last line per file,
-- kept where hire, departure, pay or grade differ from the file before.
WITH states AS (
  SELECT * FROM cleaned_lines WHERE hire_date IS NOT NULL AND employee_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY employee_id, extract_id ORDER BY line_no DESC) = 1
), compared AS (
  SELECT *, ROW_NUMBER() OVER w AS place, LAG(hire_date) OVER w AS h, LAG(departure_date) OVER w AS d, LAG(nominal_salary) OVER w AS s, LAG(grade) OVER w AS g
  FROM states WINDOW w AS (PARTITION BY employee_id ORDER BY exported_at, extract_id)
), changed AS (
  SELECT *, CASE WHEN place = 1 THEN 'first' WHEN hire_date IS DISTINCT FROM h THEN 'rehire' WHEN departure_date IS DISTINCT FROM d THEN 'departure'
    WHEN nominal_salary IS DISTINCT FROM s OR grade IS DISTINCT FROM g THEN 'pay' END AS change
  FROM compared
)
SELECT employee_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, exported_at AS valid_from, LEAD(exported_at) OVER w AS valid_to, change,
  hire_date, departure_date, nominal_salary, grade, extract_id
FROM changed WHERE change IS NOT NULL WINDOW w AS (PARTITION BY employee_id ORDER BY place)
