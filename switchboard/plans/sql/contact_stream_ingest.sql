-- Daily satisfaction counts over each contact's latest delivery.
WITH rows AS (
    SELECT 'chats' AS department, contact_id, date_idx, catg_id, rating, received_at FROM wk_chats
    UNION ALL SELECT 'calls', contact_id, date_idx, catg_id, rating, received_at FROM wk_phone
    UNION ALL SELECT 'emails', contact_id, date_idx, catg_id, rating, received_at FROM wk_email
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY department, contact_id ORDER BY received_at DESC) AS rn
        FROM rows) WHERE rn = 1
)
SELECT department, date_idx, catg_id,
       count(*) FILTER (WHERE rating = 0) AS yes_rate,
       count(*) FILTER (WHERE rating = 1) AS no_rate,
       count(rating) AS rates
FROM latest
GROUP BY department, date_idx, catg_id
