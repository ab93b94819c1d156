-- Agent scorecard per agent and work week from every weekly source.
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
), week_att AS (
    SELECT k.date_week, a.emp_code AS employee_code, a.attendance_status AS attendance_type,
           count(*) AS total_attendance
    FROM attendances AS a JOIN week_keys AS k ON a.date_idx = k.idx
    WHERE a.emp_code IN (SELECT emp_code FROM agents)
    GROUP BY k.date_week, a.emp_code, a.attendance_status
), week_qa AS (
    SELECT date_idx AS date_week, emp_code,
           CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
    FROM qa_score GROUP BY date_idx, emp_code
), parts AS (
    SELECT employee_code, date_week, csat AS yes, dsat AS no, handling_time AS ht,
           NULL::BIGINT AS qa, NULL::BIGINT AS on_time, NULL::BIGINT AS att_days
    FROM weekly
    UNION ALL
    SELECT employee_code, date_week, NULL, NULL, NULL, NULL,
           CASE WHEN lower(attendance_type) = 'on time' THEN total_attendance ELSE 0 END,
           total_attendance
    FROM week_att
    UNION ALL
    SELECT emp_code, date_week, NULL, NULL, NULL, total_score, NULL, NULL FROM week_qa
), sums AS (
    SELECT employee_code, date_week,
           CAST(coalesce(sum(yes), 0) AS BIGINT) AS yes, CAST(coalesce(sum(no), 0) AS BIGINT) AS no,
           avg(ht) AS handling_time, avg(qa) / 100 AS qa_score,
           CAST(sum(on_time) AS DOUBLE) / nullif(sum(att_days), 0) AS on_time_share
    FROM parts GROUP BY employee_code, date_week
)
SELECT employee_code, date_week, yes + no AS total, yes, no,
       CAST(yes AS DOUBLE) / nullif(yes + no, 0) AS yes_rate, handling_time, qa_score, on_time_share,
       CASE WHEN yes > no THEN 'Good' WHEN yes < no THEN 'Review' END AS status
FROM sums
