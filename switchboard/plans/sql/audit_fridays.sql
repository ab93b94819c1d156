-- Fridays under the scheduled-workday week rules.
SELECT idx, dates
FROM calendar
WHERE days_week = 5
  AND week_year <> 1
  AND week_year < (SELECT max(week_year) FROM calendar) - 1
  AND year(week_start) >= years AND year(week_end) <= years
