-- Weekly rollups of each contact's latest delivery, with the last month whose deliveries touched the week.
WITH deliveries AS (
    SELECT DISTINCT 'calls' AS channel, contact_id, date_idx, emp_code, catg_id, rating, received_at, aht FROM wk_phone
    UNION ALL SELECT DISTINCT 'chats', contact_id, date_idx, emp_code, catg_id, rating, received_at, aht FROM wk_chats
    UNION ALL SELECT DISTINCT 'emails', contact_id, date_idx, emp_code, catg_id, rating, received_at, NULL FROM wk_email
), weeks AS (
    SELECT idx, max(idx) OVER (PARTITION BY week_start) AS date_week FROM calendar WHERE days_week < 6
), versions AS (
    -- Each contact as it was after every month in which it was delivered, and after the month before.
    SELECT channel, contact_id, date_trunc('month', received_at) AS month, arg_max(date_idx, received_at) AS after FROM deliveries GROUP BY ALL
), touches AS (
    SELECT channel, month, unnest([after, lag(after) OVER (PARTITION BY channel, contact_id ORDER BY month)]) AS idx FROM versions
), refreshed AS (
    SELECT channel, date_week, CAST(max(month) AS DATE) AS refreshed_in FROM touches JOIN weeks USING (idx) GROUP BY ALL
), latest AS (
    SELECT *, regexp_extract_all(aht, '[0-9]+') AS hms,
           regexp_full_match(aht, '\s*[0-9]{1,2}:[0-5]?[0-9]:[0-5]?[0-9]\s*') AS timed
    FROM deliveries QUALIFY received_at = max(received_at) OVER (PARTITION BY channel, contact_id)
), seconds AS (
    SELECT *, CASE WHEN timed THEN hms[1]::BIGINT * 3600 + hms[2]::BIGINT * 60 + hms[3]::BIGINT END AS s FROM latest
)
SELECT channel, date_week, emp_code AS employee_code, catg_id AS category_type,
       CAST(sum(s) // nullif(count(s), 0) AS BIGINT) AS handling_time,
       count(*) FILTER (WHERE rating = 0) AS csat, count(*) FILTER (WHERE rating = 1) AS dsat, refreshed_in
FROM seconds JOIN weeks ON weeks.idx = date_idx JOIN refreshed USING (channel, date_week)
GROUP BY ALL
