-- Half hours in which waits began, with the largest number of waits open at one moment.
WITH stacked AS (
    SELECT DISTINCT 'Chat' AS channel, * FROM queue_chats
    UNION ALL SELECT DISTINCT 'Phone', * FROM queue_phone
), waits AS (
    SELECT channel, contact_id, queued_at, ended_at, lower(trim(outcome)) AS outcome,
           epoch_us(ended_at) - epoch_us(queued_at) AS us, time_bucket(INTERVAL 30 MINUTE, queued_at) AS interval_start
    FROM stacked WHERE ended_at >= queued_at
), halves AS (
    SELECT channel, interval_start, count(*) AS offered,
           count(*) FILTER (WHERE outcome = 'answered') AS answered,
           count(*) FILTER (WHERE outcome = 'abandoned') AS abandoned,
           count(*) FILTER (WHERE outcome = 'answered' AND us <= 20000000) AS in_target,
           avg(us / 1e6) FILTER (WHERE outcome = 'answered') AS avg_wait_s
    FROM waits GROUP BY ALL
), moments AS (
    -- The queue is longest when a wait begins, or at the start of the half hour.
    SELECT channel, interval_start, queued_at AS at FROM waits
    UNION SELECT channel, interval_start, interval_start FROM halves
), peaks AS (
    SELECT channel, interval_start, max(open) AS peak_waiting FROM (
        SELECT m.channel, m.interval_start, m.at, count(w.contact_id) AS open
        FROM moments AS m LEFT JOIN waits AS w
          ON w.channel = m.channel AND w.queued_at <= m.at AND w.ended_at > m.at
        GROUP BY ALL) AS counted
    GROUP BY ALL
)
SELECT channel, interval_start, offered, answered, abandoned, in_target,
       in_target / offered AS service_level, avg_wait_s, peak_waiting
FROM halves JOIN peaks USING (channel, interval_start)
