-- Monday-Friday of full weeks, outside ISO week 1 and the last two ISO weeks.
SELECT idx, dates, years, months
FROM calendar
WHERE days_week BETWEEN 1 AND 5
  AND week_year <> 1
  AND week_year < (SELECT max(week_year) FROM calendar) - 1
  AND year(week_start) >= years AND year(week_end) <= years
