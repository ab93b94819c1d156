-- Weekly satisfaction rates from the deliveries before the week closed, and from all of them.
WITH deliveries AS (
    SELECT DISTINCT 'chats' AS channel, contact_id, date_idx, rating, received_at FROM wk_chats
    UNION ALL SELECT DISTINCT 'calls', contact_id, date_idx, rating, received_at FROM wk_phone
    UNION ALL SELECT DISTINCT 'emails', contact_id, date_idx, rating, received_at FROM wk_email
), days AS (
    SELECT idx, week_end + 1 AS closes, max(idx) OVER (PARTITION BY week_start) AS date_week FROM calendar WHERE days_week < 6
), weeks AS (SELECT DISTINCT date_week, closes FROM days
), counted AS (
    SELECT channel, date_week, 'final' AS figures, rating FROM (
        SELECT * FROM deliveries QUALIFY received_at = max(received_at) OVER (PARTITION BY channel, contact_id)) AS d
    JOIN days ON days.idx = d.date_idx
    UNION ALL
    SELECT channel, days.date_week, 'first', rating FROM (
        SELECT d.*, w.date_week AS closed FROM deliveries AS d JOIN weeks AS w ON d.received_at < w.closes
        QUALIFY received_at = max(received_at) OVER (PARTITION BY channel, contact_id, w.date_week)) AS d
    JOIN days ON days.idx = d.date_idx AND days.date_week = d.closed
), sums AS (
    SELECT channel, date_week,
           count(*) FILTER (WHERE figures = 'first' AND rating IN (0, 1)) AS first_rated,
           count(*) FILTER (WHERE figures = 'final' AND rating IN (0, 1)) AS final_rated,
           count(*) FILTER (WHERE figures = 'first' AND rating = 0) / nullif(first_rated, 0) AS first_rate,
           count(*) FILTER (WHERE figures = 'final' AND rating = 0) / nullif(final_rated, 0) AS final_rate
    FROM counted GROUP BY channel, date_week
)
SELECT *, final_rate - first_rate AS rate_change FROM sums
