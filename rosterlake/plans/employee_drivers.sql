-- Each employee's top 10 features by absolute contribution.
WITH attr AS (
  SELECT employee_id, 'age' AS feature, CAST(age AS DOUBLE) AS value, (41 - age) / 32.0 AS contribution FROM roster WHERE age IS NOT NULL
  UNION ALL SELECT employee_id, 'nominal_salary', nominal_salary, (1900 - nominal_salary) / 2048.0 FROM roster WHERE nominal_salary IS NOT NULL
  UNION ALL SELECT employee_id, 'grade', floor(grade), (13 - floor(grade)) / 32.0 FROM roster WHERE grade IS NOT NULL
  UNION ALL SELECT employee_id, 'tax_category', CAST(tax_category AS DOUBLE), (3 - tax_category) / 16.0 FROM roster WHERE tax_category IS NOT NULL
)
SELECT employee_id, CAST(rn AS INTEGER) AS rank, feature, value, contribution FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY abs(contribution) DESC, feature COLLATE "binary") AS rn FROM attr)
WHERE rn <= 10
