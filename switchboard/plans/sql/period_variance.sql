-- Week-over-week change of each channel's rated total with its label.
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
), channels AS (SELECT unnest(['calls', 'chats', 'emails']) AS channel), weeks AS (SELECT week_start, max(idx) AS date_week FROM calendar WHERE days_week < 6 GROUP BY week_start), sums AS (
    SELECT channel, date_week, sum(csat + dsat) AS total FROM weekly GROUP BY channel, date_week
), spine AS (
    SELECT ch.channel, w.week_start, w.date_week, CAST(coalesce(s.total, 0) AS BIGINT) AS total
    FROM weeks AS w CROSS JOIN channels AS ch
    LEFT JOIN sums AS s ON s.channel = ch.channel AND s.date_week = w.date_week
), pairs AS (
    SELECT a.channel, a.date_week, a.total, b.total AS prior_total, a.total - b.total AS difference
    FROM spine AS a LEFT JOIN spine AS b ON b.channel = a.channel AND b.week_start = a.week_start - 7
), tenths AS (
    SELECT *, (2000 * abs(difference) + abs(prior_total)) // nullif(2 * abs(prior_total), 0) AS t
    FROM pairs
)
SELECT channel, date_week, total, prior_total, difference,
       CAST(difference AS DOUBLE) / nullif(prior_total, 0) AS pct,
       CASE WHEN prior_total IS NULL OR prior_total = 0 OR difference = 0 THEN NULL
            ELSE ' ' || (CASE WHEN difference > 0 THEN '+' ELSE '-' END) || format('{:,}', abs(difference))
                 || ' | '
                 || (CASE WHEN t = 0 THEN '0%'
                          ELSE (CASE WHEN (difference < 0) <> (prior_total < 0) THEN '-' ELSE '+' END)
                               || CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) || '%' END)
                 || (CASE WHEN difference > 0 THEN ' ▲' ELSE ' ▼' END)
       END AS label
FROM tenths
