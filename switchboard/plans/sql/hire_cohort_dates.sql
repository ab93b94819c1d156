-- First Monday outside ISO week 1 of January, April, July and October.
SELECT years, months, min(idx) AS hire_idx
FROM calendar
WHERE months IN (1, 4, 7, 10) AND days_week = 1 AND week_year > 1
GROUP BY years, months
