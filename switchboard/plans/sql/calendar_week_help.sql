-- Monday-Friday days and the index of their week's last weekday.
SELECT idx, week_start, max(idx) OVER (PARTITION BY week_start) AS max_idx_week
FROM calendar
WHERE days_week < 6
