-- Rows and distinct locations, zones and levels.
SELECT COUNT(*) AS rows, COUNT(DISTINCT location) AS locations, COUNT(DISTINCT pay_zone) AS zones, COUNT(DISTINCT ref_level) AS levels FROM market_pay
