-- Busiest and quietest days of each month by rated volume, ties included.
WITH daily AS (
    SELECT department, date_idx, catg_id,
           count(*) FILTER (WHERE rating = 0) AS yes_rate,
           count(*) FILTER (WHERE rating = 1) AS no_rate,
           count(rating) AS rates
    FROM (
        SELECT 'chats' AS department, date_idx, catg_id, rating FROM wk_chats
        UNION ALL SELECT 'calls', date_idx, catg_id, rating FROM wk_phone
        UNION ALL SELECT 'emails', date_idx, catg_id, rating FROM wk_email
    ) AS stacked
    GROUP BY department, date_idx, catg_id
), per_day AS (
    SELECT d.date_idx, c.years, c.months, CAST(sum(d.rates) AS BIGINT) AS contacts
    FROM daily AS d JOIN calendar AS c ON c.idx = d.date_idx
    GROUP BY d.date_idx, c.years, c.months
), flagged AS (
    SELECT *, CASE WHEN contacts = max(contacts) OVER (PARTITION BY years, months) THEN 'highest'
                   WHEN contacts = min(contacts) OVER (PARTITION BY years, months) THEN 'lowest' END AS flag
    FROM per_day
)
SELECT *, CASE WHEN flag IS NOT NULL THEN '#FFFFFF' END AS color FROM flagged
