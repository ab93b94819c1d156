-- Five weekly KPIs per calendar week beside their baselines.
WITH week_keys AS (
    SELECT idx, week_start, max(idx) OVER (PARTITION BY week_start) AS date_week
    FROM calendar WHERE days_week < 6
), weekly AS (
    SELECT channel, date_week, employee_code, category_type,
           CAST(sum(aht_s) // nullif(count(aht_s), 0) AS BIGINT) AS handling_time,
           count(*) FILTER (WHERE rating = 0) AS csat,
           count(*) FILTER (WHERE rating = 1) AS dsat
    FROM (
        SELECT 'calls' AS channel, k.date_week, f.emp_code AS employee_code, f.catg_id AS category_type,
               f.rating, CASE WHEN regexp_full_match(f.aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60
                THEN TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) * 3600
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) * 60
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT)
           END AS aht_s
        FROM wk_phone AS f JOIN week_keys AS k ON f.date_idx = k.idx
        UNION ALL
        SELECT 'chats', k.date_week, f.emp_code, f.catg_id, f.rating, CASE WHEN regexp_full_match(f.aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60
                THEN TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) * 3600
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) * 60
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT)
           END
        FROM wk_chats AS f JOIN week_keys AS k ON f.date_idx = k.idx
        UNION ALL
        SELECT 'emails', k.date_week, f.emp_code, f.catg_id, f.rating, NULL
        FROM wk_email AS f JOIN week_keys AS k ON f.date_idx = k.idx
    ) AS rows
    GROUP BY channel, date_week, employee_code, category_type
), daily AS (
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
), week_qa AS (
    SELECT date_idx AS date_week, emp_code,
           CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
    FROM qa_score GROUP BY date_idx, emp_code
), weeks AS (
    SELECT DISTINCT week_start FROM calendar
), day_rates AS (
    SELECT c.dates, c.week_start, d.yes_rate, d.rates
    FROM daily AS d JOIN calendar AS c ON c.idx = d.date_idx
), week_overall AS (
    SELECT week_start, CAST(sum(yes_rate) AS DOUBLE) / nullif(sum(rates), 0) AS value
    FROM day_rates GROUP BY week_start
), month_overall AS (
    SELECT CAST(date_trunc('month', dates) AS DATE) AS month_start,
           CAST(sum(yes_rate) AS DOUBLE) / nullif(sum(rates), 0) AS compare
    FROM day_rates GROUP BY 1
), overall AS (
    SELECT w.week_start, 0 AS ord, o.value, m.compare
    FROM weeks AS w
    LEFT JOIN week_overall AS o ON o.week_start = w.week_start
    LEFT JOIN month_overall AS m
           ON m.month_start = CAST(date_trunc('month', w.week_start) - INTERVAL 1 MONTH AS DATE)
), chan AS (
    SELECT w.channel, c.week_start, CAST(sum(csat) AS DOUBLE) / nullif(sum(csat + dsat), 0) AS value
    FROM weekly AS w JOIN calendar AS c ON c.idx = w.date_week
    GROUP BY w.channel, c.week_start
), chan_rows AS (
    SELECT w.week_start, CASE ch.channel WHEN 'emails' THEN 1 WHEN 'calls' THEN 2 ELSE 3 END AS ord,
           a.value, b.value AS compare
    FROM weeks AS w CROSS JOIN (SELECT unnest(['emails', 'calls', 'chats']) AS channel) AS ch
    LEFT JOIN chan AS a ON a.channel = ch.channel AND a.week_start = w.week_start
    LEFT JOIN chan AS b ON b.channel = ch.channel AND b.week_start = w.week_start - 7
), qa AS (
    SELECT c.week_start, avg(q.total_score) / 100 AS value
    FROM week_qa AS q JOIN calendar AS c ON c.idx = q.date_week GROUP BY c.week_start
), qa_rows AS (
    SELECT w.week_start, 4 AS ord, a.value, b.value AS compare
    FROM weeks AS w
    LEFT JOIN qa AS a ON a.week_start = w.week_start
    LEFT JOIN qa AS b ON b.week_start = w.week_start - 7
), alle AS (
    SELECT * FROM overall UNION ALL SELECT * FROM chan_rows UNION ALL SELECT * FROM qa_rows
)
SELECT week_start, CAST(ord AS INTEGER) AS "order",
       CASE ord WHEN 0 THEN 'overall rate' WHEN 1 THEN 'email rate' WHEN 2 THEN 'call rate'
                WHEN 3 THEN 'chat rate' ELSE 'qa score' END AS metric,
       CAST(value AS DOUBLE) AS value, CAST(compare AS DOUBLE) AS compare,
       value < compare AS is_alert
FROM alle
