-- Span, totals, planned total ahead and plan errors per series in both tables.
WITH long AS (
  SELECT company, 'hires' AS metric, month, CAST(hires AS DOUBLE) AS y FROM series
  UNION ALL SELECT company, 'departures', month, CAST(departures AS DOUBLE) FROM series
  UNION ALL SELECT company, 'net_hires', month, CAST(net_hires AS DOUBLE) FROM series
  UNION ALL SELECT company, 'headcount', month, CAST(headcount AS DOUBLE) FROM series
  UNION ALL SELECT company, 'turnover_rate', month, turnover_rate FROM series
), pl AS (
  SELECT company, CASE metric WHEN 'Hires' THEN 'hires' WHEN 'Departures' THEN 'departures' WHEN 'NetHires' THEN 'net_hires'
    WHEN 'Headcount' THEN 'headcount' END AS metric, month, value AS plan
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY company, metric, month ORDER BY submitted_at DESC, plan_id DESC) AS rn FROM workforce_plan)
  WHERE rn = 1
), err AS (
  SELECT a.company, a.metric, COUNT(*) AS pairs, AVG(abs(p.plan - a.y)) AS mae,
    AVG(CASE WHEN a.y <> 0 THEN abs(p.plan - a.y) / abs(a.y) END) * 100 AS mape,
    sqrt(AVG((p.plan - a.y) * (p.plan - a.y))) AS rmse, AVG(p.plan - a.y) AS bias
  FROM long a JOIN pl p ON p.company = a.company AND p.metric = a.metric AND p.month = a.month
  WHERE a.metric IN ('hires', 'departures', 'net_hires', 'headcount') AND a.y IS NOT NULL AND p.plan IS NOT NULL
  GROUP BY a.company, a.metric
),
h AS (SELECT company, metric, MIN(month) AS first_month, MAX(month) AS last_month, SUM(y) AS hist_sum, AVG(y) AS hist_mean
  FROM long WHERE metric IN ('hires', 'departures', 'net_hires', 'headcount') GROUP BY company, metric),
k AS (SELECT h.* FROM h WHERE EXISTS (SELECT 1 FROM pl WHERE pl.company = h.company AND pl.metric = h.metric)),
ahead AS (SELECT k.company, k.metric, SUM(pl.plan) AS ahead_sum FROM k JOIN pl ON pl.company = k.company AND pl.metric = k.metric
  AND pl.month > k.last_month AND pl.month <= k.last_month + INTERVAL 12 MONTH GROUP BY k.company, k.metric)
SELECT k.company, k.metric, k.first_month, k.last_month, k.hist_sum, k.hist_mean, a.ahead_sum, e.mae, e.mape,
  COALESCE(e.mape < 50, FALSE) AS good_fit
FROM k LEFT JOIN ahead a ON a.company = k.company AND a.metric = k.metric LEFT JOIN err e ON e.company = k.company AND e.metric = k.metric
