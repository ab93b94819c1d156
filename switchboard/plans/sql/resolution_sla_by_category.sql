-- Contacts resolved within 900 seconds, from the first answered wait to the end of the conversation.
WITH waits AS (
    SELECT channel, contact_id, min(queued_at) AS queued_at, max(ended_at) AS ended_at
    FROM (SELECT 'Chat' AS channel, * FROM queue_chats UNION ALL SELECT 'Phone', * FROM queue_phone) AS stacked
    WHERE lower(trim(outcome)) = 'answered' AND ended_at >= queued_at
    GROUP BY ALL
), contacts AS (
    SELECT DISTINCT channel, contact_id, catg_id, regexp_extract_all(trim(aht), '[0-9]+') AS hms
    FROM (SELECT 'Chat' AS channel, * FROM wk_chats UNION ALL SELECT 'Phone', * FROM wk_phone) AS stacked
    QUALIFY received_at = max(received_at) OVER (PARTITION BY channel, contact_id)
        AND regexp_full_match(trim(aht), '[0-9]{1,2}:[0-5]?[0-9]:[0-5]?[0-9]')
), resolved AS (
    SELECT channel, category_name,
           epoch(ended_at) - epoch(queued_at) + hms[1]::INT * 3600 + hms[2]::INT * 60 + hms[3]::INT AS seconds
    FROM contacts JOIN waits USING (channel, contact_id) JOIN category ON category.idx = catg_id
)
SELECT channel, category_name, count(*) AS contacts, count(*) FILTER (WHERE seconds <= 900) AS in_target,
       count(*) FILTER (WHERE seconds <= 900) / count(*) AS share, avg(seconds) AS avg_resolution_s
FROM resolved GROUP BY channel, category_name
