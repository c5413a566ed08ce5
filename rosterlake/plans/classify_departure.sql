-- Roster rows per departure type with its voluntary category.
SELECT departure_type,
  CASE WHEN departure_type IS NULL THEN 'Other / Unknown'
       WHEN contains(lower(departure_type), 'involuntary') THEN 'Non-voluntary / Other'
       WHEN contains(lower(departure_type), 'voluntary') THEN 'Voluntary'
       ELSE 'Non-voluntary / Other' END AS category,
  COUNT(*) AS employees
FROM roster GROUP BY departure_type
