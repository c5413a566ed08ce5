-- Latest fr-2.4 scores of roster employees with the leaving label.
SELECT s.score_id, r.employee_id, CAST(r.departure_date IS NOT NULL AS INTEGER) AS label, s.score, r.job_property, r.division, r.department
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY registry_number, scored_on, model_version ORDER BY delivered_at DESC, score_id DESC) AS rn
      FROM risk_scores) s
JOIN roster r ON r.employee_id = s.registry_number
WHERE s.rn = 1 AND s.score IS NOT NULL AND s.model_version = 'fr-2.4'
