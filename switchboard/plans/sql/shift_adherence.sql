-- Punches per shift against the attendance record.
WITH shifts AS (
    SELECT c.years, c.months, p.date_idx, p.emp_code, min(p.shift_start) AS begins, min(p.punched_at) AS arrives
    FROM shift_punches AS p JOIN calendar AS c ON c.idx = p.date_idx
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(arrives > begins, false) AS late,
           CASE WHEN arrives IS NULL THEN 'absent' WHEN arrives > begins THEN 'late' ELSE 'on time' END AS shown
    FROM shifts
), records AS (
    SELECT date_idx, emp_code, list(lower(trim(attendance_status))) AS known
    FROM attendances WHERE attendance_status IS NOT NULL GROUP BY ALL
)
SELECT emp_code, years, months, count(*) AS shifts, count(*) FILTER (WHERE arrives IS NULL) AS no_shows,
       count(*) FILTER (WHERE late) AS late_days,
       coalesce(sum(epoch(arrives) - epoch(begins)) FILTER (WHERE late), 0) / 60 AS late_minutes,
       count(*) FILTER (WHERE known IS NOT NULL AND NOT list_contains(known, shown)) AS conflicts
FROM judged LEFT JOIN records USING (date_idx, emp_code)
GROUP BY emp_code, years, months
