-- Monthly on-time, late and absent days per line of business and hire cohort;
-- the late share is of days known to be present, the absent share of all days.
WITH per_agent AS (
    SELECT a.emp_code, c.years, c.months, count(*) AS days,
           count(*) FILTER (WHERE lower(trim(a.attendance_status)) = 'on time') AS on_time_days,
           count(*) FILTER (WHERE lower(trim(a.attendance_status)) = 'late') AS late_days,
           count(*) FILTER (WHERE lower(trim(a.attendance_status)) = 'absent') AS absent_days
    FROM attendances AS a JOIN calendar AS c ON c.idx = a.date_idx
    GROUP BY a.emp_code, c.years, c.months
), roster AS (
    SELECT DISTINCT emp_code, lob, hire_date FROM agents
), sums AS (
    SELECT r.lob, r.hire_date, p.years, p.months,
           CAST(sum(p.days) AS BIGINT) AS days, CAST(sum(p.on_time_days) AS BIGINT) AS on_time_days,
           CAST(sum(p.late_days) AS BIGINT) AS late_days, CAST(sum(p.absent_days) AS BIGINT) AS absent_days
    FROM per_agent AS p JOIN roster AS r ON r.emp_code = p.emp_code
    GROUP BY r.lob, r.hire_date, p.years, p.months
)
SELECT lob, hire_date, years, months, days, on_time_days, late_days, absent_days,
       CAST(late_days AS DOUBLE) / nullif(on_time_days + late_days, 0) AS late_share,
       CAST(absent_days AS DOUBLE) / nullif(days, 0) AS absent_share
FROM sums
