-- The calendar from the first to the last day with any contact.
WITH span AS (
    SELECT min(date_idx) AS lo, max(date_idx) AS hi
    FROM (SELECT date_idx FROM wk_chats UNION ALL SELECT date_idx FROM wk_phone
          UNION ALL SELECT date_idx FROM wk_email) AS d
)
SELECT idx, dates, months, months_name, days, days_week, days_name, week_start
FROM calendar, span
WHERE idx BETWEEN lo AND hi
