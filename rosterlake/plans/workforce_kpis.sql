-- Period turnover against mean day-one headcount, voluntary split and stability, per company.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS m),
companies AS (SELECT DISTINCT company FROM roster),
hc AS (
  SELECT c.company, m.m, COUNT(r.hire_date) AS headcount
  FROM companies c CROSS JOIN months m LEFT JOIN roster r
    ON r.company IS NOT DISTINCT FROM c.company AND r.hire_date <= m.m AND (r.departure_date IS NULL OR r.departure_date > m.m)
  GROUP BY ALL
), mh AS (SELECT company, AVG(headcount) AS mean_headcount FROM hc GROUP BY company),
dep AS (
  SELECT company,
    COUNT(*) FILTER (WHERE departure_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30') AS departures,
    COUNT(*) FILTER (WHERE departure_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND contains(lower(departure_type), 'voluntary') AND NOT contains(lower(departure_type), 'involuntary')) AS vol,
    COUNT(*) FILTER (WHERE departure_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND departure_type IS NULL) AS unk,
    COUNT(*) FILTER (WHERE hire_date <= DATE '2025-07-01' AND (departure_date IS NULL OR departure_date > DATE '2025-07-01')) AS on_first,
    COUNT(*) FILTER (WHERE hire_date <= DATE '2025-07-01' AND (departure_date IS NULL OR departure_date > DATE '2026-06-01')) AS stayed
  FROM roster GROUP BY company
)
SELECT d.company, d.departures, mh.mean_headcount,
  CASE WHEN mh.mean_headcount = 0 THEN NULL ELSE d.departures / mh.mean_headcount * 100 END AS turnover_pct,
  CASE WHEN d.departures > 0 THEN d.vol * 100.0 / d.departures END AS voluntary_share,
  CASE WHEN d.departures > 0 THEN (d.departures - d.vol - d.unk) * 100.0 / d.departures END AS nonvoluntary_share,
  CASE WHEN d.departures > 0 THEN d.unk * 100.0 / d.departures END AS unknown_share,
  CASE WHEN d.on_first > 0 THEN d.stayed * 100.0 / d.on_first END AS stability_pct
FROM dep d JOIN mh ON mh.company IS NOT DISTINCT FROM d.company
