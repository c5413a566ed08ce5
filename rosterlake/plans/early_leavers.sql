-- Leavers within 12 calendar months of hire, per company.
SELECT company, COUNT(*) AS leavers, COUNT(*) FILTER (WHERE departure_date < hire_date + INTERVAL 12 MONTH) AS early,
  COUNT(*) FILTER (WHERE departure_date < hire_date + INTERVAL 12 MONTH) * 100.0 / COUNT(*) AS early_share
FROM roster WHERE departure_date IS NOT NULL GROUP BY company
