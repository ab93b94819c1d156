-- Rated contact volume per day of the week with its share.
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
), per AS (
    SELECT c.days_week, c.days_name, CAST(sum(d.rates) AS BIGINT) AS contacts
    FROM daily AS d JOIN calendar AS c ON c.idx = d.date_idx
    GROUP BY c.days_week, c.days_name
)
SELECT days_week, days_name, contacts,
       CAST(contacts AS DOUBLE) / nullif(sum(contacts) OVER (), 0) AS share
FROM per
