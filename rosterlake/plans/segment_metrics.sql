-- Score quality per segment at the F1-best threshold, largest first.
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
seg AS (SELECT *, COALESCE(job_property, division, department, 'Unknown') AS segment FROM labelled),
base AS (SELECT segment, COUNT(*) AS rows, AVG(label) AS base_rate,
  COUNT(*) FILTER (WHERE score >= (SELECT f1_threshold FROM best) AND label = 1) AS tp,
  COUNT(*) FILTER (WHERE score >= (SELECT f1_threshold FROM best) AND label = 0) AS fp,
  COUNT(*) FILTER (WHERE score < (SELECT f1_threshold FROM best) AND label = 1) AS fn
  FROM seg GROUP BY segment HAVING COUNT(*) >= 20),
auc AS (SELECT p.segment, SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS s,
  COUNT(*) AS pairs FROM seg p JOIN seg n ON p.segment = n.segment AND p.label = 1 AND n.label = 0 GROUP BY p.segment),
sm AS (SELECT b.*, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall, a.s / a.pairs AS auc
  FROM base b LEFT JOIN auc a ON a.segment = b.segment)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, segment COLLATE "binary") AS INTEGER) AS rank, segment, CAST(rows AS BIGINT) AS rows,
  base_rate, auc, precision, recall, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM sm
