-- Product-limit retention per company and month of service, from the literal definitions.
WITH observed AS (
  SELECT company, hire_date, COALESCE(departure_date <= last_day, FALSE) AS has_left,
    CASE WHEN departure_date <= last_day THEN departure_date ELSE last_day END AS until
  FROM roster, (SELECT CAST(MAX(exported_at) AS DATE) AS last_day FROM extract_files)
  WHERE hire_date <= last_day AND (departure_date IS NULL OR departure_date >= hire_date)
), served AS (
  SELECT company, has_left, (SELECT MAX(k) FROM range(0, 1201) t(k) WHERE hire_date + to_months(CAST(k AS INTEGER)) <= until) AS months FROM observed
), spine AS (
  SELECT company, unnest(range(0, MAX(months) + 1)) AS service_month FROM served GROUP BY company
), counted AS (
  SELECT s.company, s.service_month, COUNT(*) AS at_risk, COUNT(*) FILTER (has_left AND months = s.service_month) AS leavers
  FROM spine s JOIN served o ON o.company IS NOT DISTINCT FROM s.company AND o.months >= s.service_month GROUP BY ALL
)
SELECT company, CAST(service_month AS INTEGER) AS service_month, at_risk, leavers,
  product(1 - leavers / at_risk) OVER (PARTITION BY company ORDER BY service_month) AS retention
FROM counted
