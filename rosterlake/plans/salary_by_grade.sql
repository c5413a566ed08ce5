-- Rows and mean salary per grade for the period's leavers.
SELECT grade, COUNT(*) AS employees, AVG(nominal_salary) AS mean_salary FROM roster
WHERE departure_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND grade IS NOT NULL GROUP BY grade
