-- Range and width for every distinct (level, location, zone) key.
WITH k AS (SELECT DISTINCT ref_level, location, pay_zone FROM market_pay)
SELECT k.ref_level, k.location, k.pay_zone, m.p25, m.p50, m.p75, m.p75 - m.p25 AS width
FROM k JOIN market_pay m ON upper(regexp_replace(k.ref_level, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = upper(regexp_replace(m.ref_level, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AND k.location = m.location AND k.pay_zone = m.pay_zone
