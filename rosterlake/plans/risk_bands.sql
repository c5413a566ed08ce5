-- Risk band of each latest score.
SELECT score_id, registry_number, score,
  CASE WHEN score IS NULL THEN NULL WHEN score < 0.3 THEN 'Low risk' WHEN score < 0.6 THEN 'Medium risk' ELSE 'High risk' END AS risk_band
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY registry_number, scored_on, model_version ORDER BY delivered_at DESC, score_id DESC) AS rn
      FROM risk_scores) WHERE rn = 1
