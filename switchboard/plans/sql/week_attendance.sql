-- Days per work week, agent and attendance status, for rostered agents.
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
