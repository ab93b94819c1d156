-- Rows of each of the eight reporting views.
WITH
v_daily_summary AS (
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
),
v_calendar_week_help AS (
    SELECT idx, week_start, max(idx) OVER (PARTITION BY week_start) AS max_idx_week
    FROM calendar
    WHERE days_week < 6
),
v_week_attendance AS (
    WITH week_keys AS (
        SELECT idx, max(idx) OVER (PARTITION BY week_start) AS date_week
        FROM calendar WHERE days_week < 6
    )
    SELECT k.date_week, a.emp_code AS employee_code, a.attendance_status AS attendance_type,
           count(*) AS total_attendance
    FROM attendances AS a
    JOIN week_keys AS k ON a.date_idx = k.idx
    WHERE a.emp_code IN (SELECT emp_code FROM agents)
    GROUP BY k.date_week, a.emp_code, a.attendance_status
),
v_week_calls AS (
    WITH week_keys AS (
        SELECT idx, max(idx) OVER (PARTITION BY week_start) AS date_week
        FROM calendar WHERE days_week < 6
    ), parsed AS (
        SELECT k.date_week, f.emp_code, f.catg_id, f.rating,
               CASE WHEN regexp_full_match(f.aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                     AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                     AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60
                    THEN TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) * 3600
                       + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) * 60
                       + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT)
               END AS aht_s
        FROM wk_phone AS f
        JOIN week_keys AS k ON f.date_idx = k.idx
    )
    SELECT date_week, emp_code AS employee_code, catg_id AS category_type,
           CAST(sum(aht_s) // nullif(count(aht_s), 0) AS BIGINT) AS handling_time,
           count(*) FILTER (WHERE rating = 0) AS csat,
           count(*) FILTER (WHERE rating = 1) AS dsat
    FROM parsed
    GROUP BY date_week, emp_code, catg_id
),
v_week_chats AS (
    WITH week_keys AS (
        SELECT idx, max(idx) OVER (PARTITION BY week_start) AS date_week
        FROM calendar WHERE days_week < 6
    ), parsed AS (
        SELECT k.date_week, f.emp_code, f.catg_id, f.rating,
               CASE WHEN regexp_full_match(f.aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                     AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                     AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60
                    THEN TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) * 3600
                       + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) * 60
                       + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT)
               END AS aht_s
        FROM wk_chats AS f
        JOIN week_keys AS k ON f.date_idx = k.idx
    )
    SELECT date_week, emp_code AS employee_code, catg_id AS category_type,
           CAST(sum(aht_s) // nullif(count(aht_s), 0) AS BIGINT) AS handling_time,
           count(*) FILTER (WHERE rating = 0) AS csat,
           count(*) FILTER (WHERE rating = 1) AS dsat
    FROM parsed
    GROUP BY date_week, emp_code, catg_id
),
v_week_emails AS (
    WITH week_keys AS (
        SELECT idx, max(idx) OVER (PARTITION BY week_start) AS date_week
        FROM calendar WHERE days_week < 6
    )
    SELECT k.date_week, f.emp_code AS employee_code, f.catg_id AS category_type,
           count(*) FILTER (WHERE f.rating = 0) AS csat,
           count(*) FILTER (WHERE f.rating = 1) AS dsat
    FROM wk_email AS f
    JOIN week_keys AS k ON f.date_idx = k.idx
    GROUP BY k.date_week, f.emp_code, f.catg_id
),
v_week_qa_score AS (
    SELECT date_idx AS date_week, emp_code,
           CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
    FROM qa_score
    GROUP BY date_idx, emp_code
),
v_work_calendar AS (
    WITH span AS (
        SELECT min(date_idx) AS lo, max(date_idx) AS hi
        FROM (SELECT date_idx FROM wk_chats UNION ALL SELECT date_idx FROM wk_phone
              UNION ALL SELECT date_idx FROM wk_email) AS d
    )
    SELECT idx, dates, months, months_name, days, days_week, days_name, week_start
    FROM calendar, span
    WHERE idx BETWEEN lo AND hi
)
SELECT 'daily_summary' AS view, count(*) AS row_count FROM v_daily_summary
UNION ALL SELECT 'calendar_week_help', count(*) FROM v_calendar_week_help
UNION ALL SELECT 'week_attendance', count(*) FROM v_week_attendance
UNION ALL SELECT 'week_calls', count(*) FROM v_week_calls
UNION ALL SELECT 'week_chats', count(*) FROM v_week_chats
UNION ALL SELECT 'week_emails', count(*) FROM v_week_emails
UNION ALL SELECT 'week_qa_score', count(*) FROM v_week_qa_score
UNION ALL SELECT 'work_calendar', count(*) FROM v_work_calendar
