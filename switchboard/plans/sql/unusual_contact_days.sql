-- Workdays whose contacts are far from the median of the same weekday in the nine weeks around them.
WITH deliveries AS (
    SELECT 'Chat' AS channel, contact_id, date_idx, received_at FROM wk_chats
    UNION ALL SELECT 'Phone', contact_id, date_idx, received_at FROM wk_phone
    UNION ALL SELECT 'Email', contact_id, date_idx, received_at FROM wk_email
), latest AS (
    SELECT channel, contact_id, arg_max(date_idx, received_at) AS date_idx FROM deliveries GROUP BY ALL
), days AS (
    SELECT ch.channel, c.idx AS date_idx, c.dates, count(l.contact_id) AS contacts
    FROM calendar AS c CROSS JOIN (SELECT unnest(['Chat', 'Phone', 'Email']) AS channel) AS ch
    LEFT JOIN latest AS l ON l.channel = ch.channel AND l.date_idx = c.idx
    WHERE c.days_week < 6 GROUP BY ALL
), measured AS (
    SELECT a.channel, a.date_idx, a.contacts, median(b.contacts) AS expected,
           a.contacts / nullif(median(b.contacts), 0) - 1 AS deviation
    FROM days AS a JOIN days AS b
      ON b.channel = a.channel AND abs(b.dates - a.dates) <= 28 AND (b.dates - a.dates) % 7 = 0
    GROUP BY a.channel, a.date_idx, a.contacts
)
SELECT *, CASE WHEN expected = 0 THEN contacts > 0
               ELSE abs(deviation) > 5.19 * median(abs(deviation)) OVER (PARTITION BY channel) END AS is_unusual
FROM measured
