-- Same-month-last-year baseline errors.
WITH long AS (
  SELECT company, 'hires' AS metric, month, CAST(hires AS DOUBLE) AS y FROM series
  UNION ALL SELECT company, 'departures', month, CAST(departures AS DOUBLE) FROM series
  UNION ALL SELECT company, 'net_hires', month, CAST(net_hires AS DOUBLE) FROM series
  UNION ALL SELECT company, 'headcount', month, CAST(headcount AS DOUBLE) FROM series
  UNION ALL SELECT company, 'turnover_rate', month, turnover_rate FROM series
), naive AS (
  SELECT company, metric, COUNT(*) AS pairs, AVG(abs(y - prev)) AS mae, AVG(CASE WHEN y <> 0 THEN abs(y - prev) / abs(y) END) * 100 AS mape
  FROM (SELECT *, LAG(y, 12) OVER (PARTITION BY company, metric ORDER BY month) AS prev, COUNT(y) OVER (PARTITION BY company, metric) AS nn FROM long)
  WHERE nn >= 13 AND y IS NOT NULL AND prev IS NOT NULL GROUP BY company, metric
)
SELECT company, metric, CAST(pairs AS BIGINT) AS pairs, mae, mape FROM naive
