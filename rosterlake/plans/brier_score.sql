-- Mean squared difference between score and label.
SELECT COUNT(*) AS rows, AVG((score - label) * (score - label)) AS brier FROM labelled
