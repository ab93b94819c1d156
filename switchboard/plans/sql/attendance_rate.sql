-- Scheduled days and on-time share per work week.
WITH week_keys AS (
    SELECT idx, week_start, max(idx) OVER (PARTITION BY week_start) AS date_week
    FROM calendar WHERE days_week < 6
), week_att AS (
    SELECT k.date_week, a.emp_code AS employee_code, a.attendance_status AS attendance_type,
           count(*) AS total_attendance
    FROM attendances AS a JOIN week_keys AS k ON a.date_idx = k.idx
    WHERE a.emp_code IN (SELECT emp_code FROM agents)
    GROUP BY k.date_week, a.emp_code, a.attendance_status
)
SELECT date_week, CAST(sum(total_attendance) AS BIGINT) AS scheduled_days,
       CAST(sum(total_attendance) FILTER (WHERE lower(attendance_type) = 'on time') AS BIGINT) AS on_time_days,
       CAST(sum(total_attendance) FILTER (WHERE lower(attendance_type) = 'on time') AS DOUBLE)
           / nullif(sum(total_attendance), 0) AS on_time_share
FROM week_att
GROUP BY date_week
