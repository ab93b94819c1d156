-- Rated contacts and satisfaction per month over all channels.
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
)
SELECT c.years, c.months, CAST(sum(rates) AS BIGINT) AS total_contact,
       CAST(sum(yes_rate) AS BIGINT) AS yes,
       CAST(sum(yes_rate) AS DOUBLE) / nullif(sum(rates), 0) AS all_rate
FROM daily AS d JOIN calendar AS c ON c.idx = d.date_idx
GROUP BY c.years, c.months
