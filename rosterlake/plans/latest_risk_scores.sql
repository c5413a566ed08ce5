-- One score per employee, day and version: latest delivery, then highest score_id.
SELECT score_id, registry_number, scored_on, model_version, score, delivered_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY registry_number, scored_on, model_version ORDER BY delivered_at DESC, score_id DESC) AS rn
  FROM risk_scores) WHERE rn = 1
