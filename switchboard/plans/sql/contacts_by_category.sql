-- Rated volume per contact reason with its display label.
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
SELECT g.category_name, CAST(sum(d.rates) AS BIGINT) AS contacts,
       g.category_name || ' | ' || format('{:,}', CAST(sum(d.rates) AS BIGINT)) AS label
FROM daily AS d JOIN category AS g ON g.idx = d.catg_id
GROUP BY g.category_name
