-- Rows, mean score and positive rate per score-quantile bin (bin = edges strictly below the score).
WITH e AS (SELECT quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM labelled)
SELECT CAST(len(list_filter(e.edges, lambda x: x < l.score)) AS INTEGER) AS bin, COUNT(*) AS rows, AVG(l.score) AS mean_score,
  AVG(l.label) AS positive_rate
FROM labelled l, e GROUP BY ALL
