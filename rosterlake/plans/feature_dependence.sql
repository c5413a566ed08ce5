-- Top feature's value and contribution beside the second feature's value.
WITH attr AS (
  SELECT employee_id, 'age' AS feature, CAST(age AS DOUBLE) AS value, (41 - age) / 32.0 AS contribution FROM roster WHERE age IS NOT NULL
  UNION ALL SELECT employee_id, 'nominal_salary', nominal_salary, (1900 - nominal_salary) / 2048.0 FROM roster WHERE nominal_salary IS NOT NULL
  UNION ALL SELECT employee_id, 'grade', floor(grade), (13 - floor(grade)) / 32.0 FROM roster WHERE grade IS NOT NULL
  UNION ALL SELECT employee_id, 'tax_category', CAST(tax_category AS DOUBLE), (3 - tax_category) / 16.0 FROM roster WHERE tax_category IS NOT NULL
), imp AS (SELECT feature, AVG(abs(contribution)) AS importance FROM attr GROUP BY feature),
ranked AS (SELECT feature, importance, CAST(ROW_NUMBER() OVER (ORDER BY importance DESC, feature COLLATE "binary") AS INTEGER) AS rank FROM imp),
tops AS (SELECT (SELECT feature FROM ranked WHERE rank = 1) AS top,
  COALESCE((SELECT feature FROM ranked WHERE rank = 2), (SELECT feature FROM ranked WHERE rank = 1)) AS second)
SELECT t.employee_id, tops.top AS top_feature, t.value AS top_value, t.contribution AS top_contribution,
  tops.second AS second_feature, s.value AS second_value
FROM tops JOIN attr t ON t.feature = tops.top
LEFT JOIN attr s ON s.employee_id IS NOT DISTINCT FROM t.employee_id AND s.feature = tops.second
