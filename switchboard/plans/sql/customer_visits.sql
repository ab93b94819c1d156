-- Waits of one contact, joined while each begins at most 30 minutes after the latest end.
WITH stacked AS (
    SELECT DISTINCT 'Chat' AS channel, * FROM queue_chats
    UNION ALL SELECT DISTINCT 'Phone', * FROM queue_phone
), waits AS (
    SELECT channel, contact_id, queued_at, lower(trim(outcome)) AS outcome,
           CASE WHEN ended_at >= queued_at THEN ended_at ELSE queued_at END AS ended_at
    FROM stacked
), opened AS (
    SELECT *, coalesce(queued_at > max(ended_at) OVER (PARTITION BY channel, contact_id ORDER BY queued_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE, true) AS opens
    FROM waits
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY channel, contact_id ORDER BY queued_at) AS visit FROM opened
)
SELECT channel, contact_id, min(queued_at) AS visit_start, max(ended_at) AS visit_end, count(*) - 1 AS transfers,
       CAST(sum(epoch(ended_at) - epoch(queued_at)) AS BIGINT) AS waited_s,
       arg_max({'o': outcome}, queued_at).o AS outcome
FROM numbered GROUP BY channel, contact_id, visit
