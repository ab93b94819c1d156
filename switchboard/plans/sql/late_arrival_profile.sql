-- Rows per channel and days between the contact's day and its arrival.
WITH rows AS (
    SELECT 'Chat' AS channel, date_idx, received_at FROM wk_chats
    UNION ALL SELECT 'Phone', date_idx, received_at FROM wk_phone
    UNION ALL SELECT 'Email', date_idx, received_at FROM wk_email
), per AS (
    SELECT r.channel, CAST(CAST(r.received_at AS DATE) - c.dates AS INTEGER) AS days_late,
           count(*) AS contacts
    FROM rows AS r JOIN calendar AS c ON c.idx = r.date_idx
    GROUP BY 1, 2
)
SELECT channel, days_late, contacts,
       CAST(contacts AS DOUBLE) / sum(contacts) OVER (PARTITION BY channel) AS share
FROM per
