-- Channel cards per line of business and work week, with last week's values.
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
),
weeks AS (SELECT week_start, max(idx) AS date_week FROM calendar WHERE days_week < 6 GROUP BY week_start),
lobs AS (SELECT * FROM (VALUES ('emails', 'Email'), ('chats', 'Chat'), ('calls', 'Phone')) AS v(department, channel)),
pairs AS (SELECT DISTINCT emp_code, lob AS channel FROM agents WHERE lob IN ('Email', 'Chat', 'Phone')),
contacts AS (
    SELECT l.channel, w.date_week, sum(csat) AS yes, sum(dsat) AS no
    FROM weekly AS w JOIN lobs AS l ON l.department = w.channel
    GROUP BY l.channel, w.date_week
), qa AS (
    SELECT p.channel, q.date_week, avg(q.total_score) / 100 AS qa_score
    FROM week_qa AS q JOIN pairs AS p ON p.emp_code = q.emp_code
    GROUP BY p.channel, q.date_week
), att AS (
    SELECT p.channel, a.date_week,
           CAST(sum(CASE WHEN lower(a.attendance_type) = 'on time' THEN a.total_attendance ELSE 0 END) AS DOUBLE)
               / nullif(sum(a.total_attendance), 0) AS on_time_share
    FROM week_att AS a JOIN pairs AS p ON p.emp_code = a.employee_code
    GROUP BY p.channel, a.date_week
), cards AS (
    SELECT l.channel, w.week_start, w.date_week,
           CAST(coalesce(c.yes, 0) + coalesce(c.no, 0) AS BIGINT) AS total,
           CAST(coalesce(c.yes, 0) AS BIGINT) AS yes, CAST(coalesce(c.no, 0) AS BIGINT) AS no,
           CAST(c.yes AS DOUBLE) / nullif(c.yes + c.no, 0) AS yes_rate,
           q.qa_score, t.on_time_share
    FROM weeks AS w CROSS JOIN lobs AS l
    LEFT JOIN contacts AS c ON c.channel = l.channel AND c.date_week = w.date_week
    LEFT JOIN qa AS q ON q.channel = l.channel AND q.date_week = w.date_week
    LEFT JOIN att AS t ON t.channel = l.channel AND t.date_week = w.date_week
)
SELECT a.channel, a.date_week, a.total, a.yes, a.no, a.yes_rate, a.qa_score, a.on_time_share,
       b.total AS prior_total, b.yes_rate AS prior_yes_rate, b.qa_score AS prior_qa_score,
       b.on_time_share AS prior_on_time_share
FROM cards AS a LEFT JOIN cards AS b ON b.channel = a.channel AND b.week_start = a.week_start - 7
