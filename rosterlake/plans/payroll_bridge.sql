-- Wage bill of each company on neighbouring first days, employee by employee.
WITH spell AS (
  SELECT employee_id, hire_date, arg_max({'d': departure_date}, version).d AS ends FROM history GROUP BY ALL
), days AS (
  SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS day
), employed AS (
  SELECT e.employee_id, d.day, s.hire_date, s.ends
  FROM (SELECT DISTINCT employee_id FROM history) e CROSS JOIN days d
  JOIN spell s ON s.employee_id = e.employee_id AND s.hire_date <= d.day
  QUALIFY ROW_NUMBER() OVER (PARTITION BY e.employee_id, d.day ORDER BY s.hire_date DESC) = 1
), paid AS (
  SELECT e.employee_id, e.day, COALESCE(h.nominal_salary, 0) AS pay
  FROM employed e JOIN history h ON h.employee_id = e.employee_id AND h.hire_date = e.hire_date
  WHERE e.ends IS NULL OR e.ends > e.day
  QUALIFY ROW_NUMBER() OVER (PARTITION BY e.employee_id, e.day
    ORDER BY CAST(h.valid_from AS DATE) <= e.day DESC, CASE WHEN CAST(h.valid_from AS DATE) <= e.day THEN -h.version ELSE h.version END) = 1
), both_days AS (
  SELECT r.company, d.day AS month, a.pay AS a, b.pay AS b
  FROM (SELECT DISTINCT employee_id FROM history) e LEFT JOIN roster r ON r.employee_id = e.employee_id
  CROSS JOIN (SELECT day FROM days WHERE day < DATE '2026-07-01') d
  LEFT JOIN paid a ON a.employee_id = e.employee_id AND a.day = d.day
  LEFT JOIN paid b ON b.employee_id = e.employee_id AND b.day = d.day + INTERVAL 1 MONTH
)
SELECT company, month, round(COALESCE(SUM(a), 0), 2) AS opening, round(COALESCE(SUM(b) FILTER (a IS NULL), 0), 2) AS joined_pay,
  round(COALESCE(SUM(a) FILTER (b IS NULL), 0), 2) AS left_pay, round(COALESCE(SUM(b - a), 0), 2) AS changed_pay, round(COALESCE(SUM(b), 0), 2) AS closing
FROM both_days GROUP BY company, month
