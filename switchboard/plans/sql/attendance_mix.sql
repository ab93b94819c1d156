-- Days and share of each attendance type.
WITH week_keys AS (
    SELECT idx, week_start, max(idx) OVER (PARTITION BY week_start) AS date_week
    FROM calendar WHERE days_week < 6
), week_att AS (
    SELECT k.date_week, a.emp_code AS employee_code, a.attendance_status AS attendance_type,
           count(*) AS total_attendance
    FROM attendances AS a JOIN week_keys AS k ON a.date_idx = k.idx
    WHERE a.emp_code IN (SELECT emp_code FROM agents)
    GROUP BY k.date_week, a.emp_code, a.attendance_status
), per AS (
    SELECT attendance_type, CAST(sum(total_attendance) AS BIGINT) AS days
    FROM week_att GROUP BY attendance_type
)
SELECT attendance_type, days, CAST(days AS DOUBLE) / nullif(sum(days) OVER (), 0) AS share
FROM per
