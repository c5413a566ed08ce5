-- Leavers per company, departure month and voluntary category.
SELECT company, CAST(date_trunc('month', departure_date) AS DATE) AS month,
  CASE WHEN departure_type IS NULL THEN 'Other / Unknown'
       WHEN contains(lower(departure_type), 'involuntary') THEN 'Non-voluntary / Other'
       WHEN contains(lower(departure_type), 'voluntary') THEN 'Voluntary'
       ELSE 'Non-voluntary / Other' END AS category,
  COUNT(*) AS leavers
FROM roster WHERE departure_date IS NOT NULL GROUP BY ALL
