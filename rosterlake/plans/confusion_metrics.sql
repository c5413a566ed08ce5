-- Confusion counts and metrics at the F1-best threshold, with AUC.
WITH c AS (SELECT t.threshold,
    COUNT(*) FILTER (WHERE l.score >= t.threshold AND l.label = 1) AS tp,
    COUNT(*) FILTER (WHERE l.score >= t.threshold AND l.label = 0) AS fp,
    (SELECT COUNT(*) FROM labelled WHERE label = 1) AS p
  FROM (SELECT DISTINCT score AS threshold FROM labelled) t CROSS JOIN labelled l GROUP BY t.threshold), pr AS (SELECT threshold, tp, fp,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
    CASE WHEN p = 0 THEN 0.0 ELSE tp * 1.0 / p END AS recall FROM c), sw AS (SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  CASE WHEN 4 * precision + recall = 0 THEN 0.0 ELSE 5 * precision * recall / (4 * precision + recall) END AS f2 FROM pr),
best AS (SELECT COALESCE(arg_min(threshold, (-f1, threshold)), 0.5) AS f1_threshold FROM sw),
cm AS (SELECT COUNT(*) FILTER (WHERE score < t AND label = 0) AS tn, COUNT(*) FILTER (WHERE score >= t AND label = 0) AS fp,
    COUNT(*) FILTER (WHERE score < t AND label = 1) AS fn, COUNT(*) FILTER (WHERE score >= t AND label = 1) AS tp
  FROM labelled, (SELECT f1_threshold AS t FROM best)),
pm AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall FROM cm),
pos AS (SELECT score FROM labelled WHERE label = 1), neg AS (SELECT score FROM labelled WHERE label = 0),
auc AS (SELECT SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
  / NULLIF((SELECT COUNT(*) FROM pos) * (SELECT COUNT(*) FROM neg), 0) AS auc FROM pos p CROSS JOIN neg n)
SELECT (SELECT f1_threshold FROM best) AS threshold, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
  CAST(tp AS BIGINT) AS tp, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, (SELECT auc FROM auc) AS auc
FROM pm
