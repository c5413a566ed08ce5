-- Peak departure month (earliest on ties) and mean monthly departures per company.
SELECT company, arg_min(month, (-departures, month)) AS peak_month, CAST(MAX(departures) AS BIGINT) AS peak_departures,
  AVG(departures) AS mean_departures
FROM series GROUP BY company HAVING SUM(departures) > 0
