-- Weekly mean handling time per channel beside the previous week's.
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
), weeks AS (SELECT week_start, max(idx) AS date_week FROM calendar WHERE days_week < 6 GROUP BY week_start), sums AS (
    SELECT channel, date_week, avg(handling_time) AS aht_seconds
    FROM weekly WHERE channel IN ('calls', 'chats') GROUP BY channel, date_week
), spine AS (
    SELECT ch.channel, w.week_start, w.date_week, s.aht_seconds
    FROM weeks AS w CROSS JOIN (SELECT unnest(['calls', 'chats']) AS channel) AS ch
    LEFT JOIN sums AS s ON s.channel = ch.channel AND s.date_week = w.date_week
)
SELECT a.channel, a.date_week, a.aht_seconds, b.aht_seconds AS prior_aht_seconds,
       CASE WHEN a.aht_seconds IS NOT NULL THEN
           printf('%02d:%02d', CAST(floor(a.aht_seconds + 0.5) AS BIGINT) // 60,
                  CAST(floor(a.aht_seconds + 0.5) AS BIGINT) % 60) END AS aht_label,
       CASE WHEN b.aht_seconds IS NOT NULL THEN
           printf('%02d:%02d', CAST(floor(b.aht_seconds + 0.5) AS BIGINT) // 60,
                  CAST(floor(b.aht_seconds + 0.5) AS BIGINT) % 60) END AS prior_label
FROM spine AS a LEFT JOIN spine AS b ON b.channel = a.channel AND b.week_start = a.week_start - 7
