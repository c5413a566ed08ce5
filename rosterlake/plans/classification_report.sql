-- Per-class precision, recall, F1 and support at the F1-best threshold.
WITH c AS (SELECT t.threshold,
    COUNT(*) FILTER (WHERE l.score >= t.threshold AND l.label = 1) AS tp,
    COUNT(*) FILTER (WHERE l.score >= t.threshold AND l.label = 0) AS fp,
    (SELECT COUNT(*) FROM labelled WHERE label = 1) AS p
  FROM (SELECT DISTINCT score AS threshold FROM labelled) t CROSS JOIN labelled l GROUP BY t.threshold), pr AS (SELECT threshold, tp, fp,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
    CASE WHEN p = 0 THEN 0.0 ELSE tp * 1.0 / p END AS recall FROM c), sw AS (SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  CASE WHEN 4 * precision + recall = 0 THEN 0.0 ELSE 5 * precision * recall / (4 * precision + recall) END AS f2 FROM pr),
best AS (SELECT COALESCE(arg_min(threshold, (-f1, threshold)), 0.5) AS f1_threshold FROM sw), cm AS (SELECT COUNT(*) FILTER (WHERE score < t AND label = 0) AS tn, COUNT(*) FILTER (WHERE score >= t AND label = 0) AS fp,
    COUNT(*) FILTER (WHERE score < t AND label = 1) AS fn, COUNT(*) FILTER (WHERE score >= t AND label = 1) AS tp
  FROM labelled, (SELECT f1_threshold AS t FROM best)),
k AS (SELECT *, tn + fp + fn + tp AS n,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn * 1.0 / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn * 1.0 / (tn + fp) END AS r0,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS r1 FROM cm),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
  CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) * 1.0 / n END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * (tn + fp) + p1 * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * (tn + fp) + r1 * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * (tn + fp) + f1 * (tp + fn)) / n END, CAST(n AS BIGINT) FROM f
