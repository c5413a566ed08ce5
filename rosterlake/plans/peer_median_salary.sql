-- Median salary per grade rounded half to even; NULL below 5 peers.
SELECT round_even(grade, 0) AS grade_group, COUNT(*) AS peers,
  CASE WHEN COUNT(*) >= 5 THEN quantile_cont(nominal_salary, 0.5) END AS median_salary
FROM roster WHERE grade IS NOT NULL GROUP BY ALL
