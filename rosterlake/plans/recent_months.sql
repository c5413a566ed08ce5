-- The 36 latest months of each company's series.
SELECT company, month, hires, departures, net_hires, headcount, turnover_rate
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY company ORDER BY month DESC) AS rn FROM series) WHERE rn <= 36
