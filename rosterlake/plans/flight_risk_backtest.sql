-- Outcome of every risk score within six months, and the share of well-ordered pairs of scores.
WITH latest AS (
  SELECT * FROM risk_scores
  QUALIFY ROW_NUMBER() OVER (PARTITION BY registry_number, scored_on, model_version ORDER BY delivered_at DESC, score_id DESC) = 1
), spell AS (
  SELECT employee_id, hire_date, arg_max({'d': departure_date}, version).d AS ends FROM history GROUP BY ALL
), matched AS (
  SELECT l.*, s.ends, l.scored_on + INTERVAL 6 MONTH AS deadline
  FROM latest l JOIN spell s ON s.employee_id = l.registry_number AND s.hire_date <= l.scored_on
  WHERE l.score IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY l.score_id ORDER BY s.hire_date DESC) = 1
), judged AS (
  SELECT model_version, CAST(date_trunc('month', scored_on) AS DATE) AS month, score, CAST(COALESCE(ends <= deadline, FALSE) AS INTEGER) AS label
  FROM matched WHERE (ends IS NULL OR ends > scored_on) AND deadline <= (SELECT CAST(MAX(exported_at) AS DATE) FROM extract_files)
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_version, month ORDER BY score) + (COUNT(*) OVER (PARTITION BY model_version, month, score) - 1) / 2.0 AS place FROM judged
)
SELECT model_version, month, COUNT(*) AS rows, SUM(label) AS leavers, AVG(score) AS mean_score, SUM(label) / COUNT(*) AS leaver_rate,
  CASE WHEN SUM(label) BETWEEN 1 AND COUNT(*) - 1
    THEN (SUM(place) FILTER (label = 1) - SUM(label) * (SUM(label) + 1) / 2.0) / (SUM(label) * (COUNT(*) - SUM(label))) END AS auc
FROM ranked GROUP BY model_version, month
