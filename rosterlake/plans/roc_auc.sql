-- AUC by counting (positive, negative) pairs; ties count half.
WITH pos AS (SELECT score FROM labelled WHERE label = 1), neg AS (SELECT score FROM labelled WHERE label = 0),
pairs AS (SELECT SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS s FROM pos p CROSS JOIN neg n)
SELECT (SELECT COUNT(*) FROM pos) AS positives, (SELECT COUNT(*) FROM neg) AS negatives,
  CASE WHEN (SELECT COUNT(*) FROM pos) > 0 AND (SELECT COUNT(*) FROM neg) > 0
       THEN (SELECT s FROM pairs) / ((SELECT COUNT(*) FROM pos) * (SELECT COUNT(*) FROM neg)) END AS auc
