-- Long series kept when they have at least 3 values and a non-zero sum.
WITH long AS (
  SELECT company, 'hires' AS metric, month, CAST(hires AS DOUBLE) AS y FROM series
  UNION ALL SELECT company, 'departures', month, CAST(departures AS DOUBLE) FROM series
  UNION ALL SELECT company, 'net_hires', month, CAST(net_hires AS DOUBLE) FROM series
  UNION ALL SELECT company, 'headcount', month, CAST(headcount AS DOUBLE) FROM series
  UNION ALL SELECT company, 'turnover_rate', month, turnover_rate FROM series
)
SELECT company, metric, month, y FROM (
  SELECT *, COUNT(y) OVER (PARTITION BY company, metric) AS n, SUM(y) OVER (PARTITION BY company, metric) AS s FROM long)
WHERE n >= 3 AND s <> 0
