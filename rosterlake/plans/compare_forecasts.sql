-- Plan and baseline errors where both exist.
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
), naive AS (
  SELECT company, metric, COUNT(*) AS pairs, AVG(abs(y - prev)) AS mae, AVG(CASE WHEN y <> 0 THEN abs(y - prev) / abs(y) END) * 100 AS mape
  FROM (SELECT *, LAG(y, 12) OVER (PARTITION BY company, metric ORDER BY month) AS prev, COUNT(y) OVER (PARTITION BY company, metric) AS nn FROM long)
  WHERE nn >= 13 AND y IS NOT NULL AND prev IS NOT NULL GROUP BY company, metric
)
SELECT e.company, e.metric, 'plan' AS method, e.mae, e.mape FROM err e JOIN naive n ON n.company = e.company AND n.metric = e.metric
UNION ALL
SELECT n.company, n.metric, 'baseline', n.mae, n.mape FROM naive n JOIN err e ON n.company = e.company AND n.metric = e.metric
