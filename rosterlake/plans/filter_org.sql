-- With every level at (All), the whole roster.
SELECT * FROM roster
