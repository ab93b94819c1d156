-- Contact measures by whole months from the hire day to the work week's last
-- weekday, over agent-weeks on or after the hire day.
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
), per_week AS (
    SELECT employee_code, date_week, sum(csat) AS yes, sum(dsat) AS no,
           sum(handling_time) AS ht_sum, count(handling_time) AS ht_n
    FROM weekly GROUP BY employee_code, date_week
), hires AS (
    SELECT DISTINCT a.emp_code AS employee_code, c.dates AS hire_day
    FROM agents AS a JOIN calendar AS c ON c.idx = a.hire_date
), rows AS (
    SELECT p.*, h.hire_day, w.dates AS week_day,
           CAST(datediff('month', h.hire_day, w.dates)
                - CASE WHEN day(w.dates) < day(h.hire_day) THEN 1 ELSE 0 END AS INTEGER) AS tenure_months
    FROM per_week AS p JOIN calendar AS w ON w.idx = p.date_week
    JOIN hires AS h ON h.employee_code = p.employee_code
    WHERE w.dates >= h.hire_day
)
SELECT tenure_months, count(DISTINCT employee_code) AS agents, CAST(sum(yes) + sum(no) AS BIGINT) AS total,
       CAST(sum(yes) AS BIGINT) AS yes, CAST(sum(no) AS BIGINT) AS no,
       CAST(sum(yes) AS DOUBLE) / nullif(sum(yes) + sum(no), 0) AS yes_rate,
       CAST(sum(ht_sum) AS DOUBLE) / nullif(sum(ht_n), 0) AS handling_time
FROM rows GROUP BY tenure_months
