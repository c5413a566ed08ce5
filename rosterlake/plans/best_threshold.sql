-- Thresholds with the highest F1 and F2 (lowest threshold on ties).
WITH c AS (SELECT t.threshold,
    COUNT(*) FILTER (WHERE l.score >= t.threshold AND l.label = 1) AS tp,
    COUNT(*) FILTER (WHERE l.score >= t.threshold AND l.label = 0) AS fp,
    (SELECT COUNT(*) FROM labelled WHERE label = 1) AS p
  FROM (SELECT DISTINCT score AS threshold FROM labelled) t CROSS JOIN labelled l GROUP BY t.threshold), pr AS (SELECT threshold, tp, fp,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
    CASE WHEN p = 0 THEN 0.0 ELSE tp * 1.0 / p END AS recall FROM c), sw AS (SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  CASE WHEN 4 * precision + recall = 0 THEN 0.0 ELSE 5 * precision * recall / (4 * precision + recall) END AS f2 FROM pr)
SELECT COALESCE(arg_min(threshold, (-f1, threshold)), 0.5) AS f1_threshold, COALESCE(MAX(f1), 0.0) AS best_f1,
  COALESCE(arg_min(threshold, (-f2, threshold)), 0.5) AS f2_threshold, COALESCE(MAX(f2), 0.0) AS best_f2 FROM sw
