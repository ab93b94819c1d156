-- Every roster row with each scheduled workday on or after its hire date.
WITH workdays AS (
    SELECT idx, years, months
    FROM calendar
    WHERE days_week BETWEEN 1 AND 5
      AND week_year <> 1
      AND week_year < (SELECT max(week_year) FROM calendar) - 1
      AND year(week_start) >= years AND year(week_end) <= years
)
SELECT a.idx AS agent_idx, a.emp_code, w.idx AS date_idx, w.years, w.months
FROM agents AS a JOIN workdays AS w ON w.idx >= a.hire_date
