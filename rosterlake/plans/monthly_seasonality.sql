-- Mean of each metric per company and month of year.
SELECT company, CAST(month(month) AS INTEGER) AS month_of_year, AVG(hires) AS hires, AVG(departures) AS departures,
  AVG(net_hires) AS net_hires, AVG(headcount) AS headcount, AVG(turnover_rate) AS turnover_rate
FROM series GROUP BY ALL
