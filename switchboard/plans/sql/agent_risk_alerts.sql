-- Months in which an agent's quality score and punctuality both fell, and the run they end.
WITH RECURSIVE week_keys AS (
    SELECT idx, max(idx) OVER (PARTITION BY week_start) AS date_week FROM calendar WHERE days_week < 6
), quality AS (
    SELECT emp_code, years, months, avg(total_score) / 100 AS qa_score
    FROM (SELECT date_idx, emp_code, CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score FROM qa_score GROUP BY ALL) AS q
    JOIN calendar AS c ON c.idx = q.date_idx GROUP BY ALL
), presence AS (
    SELECT emp_code, c.years, c.months, count(*) FILTER (WHERE lower(attendance_status) = 'on time') / count(*) AS on_time_share
    FROM attendances AS a JOIN week_keys AS k ON k.idx = a.date_idx JOIN calendar AS c ON c.idx = k.date_week GROUP BY ALL
), spine AS (
    SELECT a.emp_code, m.years, m.months, m.years * 12 + m.months AS month, qa_score, on_time_share
    FROM (SELECT DISTINCT emp_code FROM agents) AS a CROSS JOIN (SELECT DISTINCT years, months FROM calendar) AS m
    LEFT JOIN quality AS q ON q.emp_code = a.emp_code AND q.years = m.years AND q.months = m.months
    LEFT JOIN presence AS p ON p.emp_code = a.emp_code AND p.years = m.years AND p.months = m.months
), pairs AS (
    SELECT s.*, b.qa_score AS prior_qa_score, b.on_time_share AS prior_on_time_share,
           CASE WHEN s.qa_score + s.on_time_share + b.qa_score + b.on_time_share IS NULL THEN NULL
                ELSE s.qa_score < b.qa_score AND s.on_time_share < b.on_time_share END AS is_alert
    FROM spine AS s LEFT JOIN spine AS b ON b.emp_code = s.emp_code AND b.month = s.month - 1
), runs AS (
    SELECT emp_code, month, 1 AS falling FROM pairs WHERE is_alert
    UNION ALL SELECT r.emp_code, r.month + 1, r.falling + 1 FROM runs AS r
    JOIN pairs AS p ON p.emp_code = r.emp_code AND p.month = r.month + 1 AND p.is_alert
)
SELECT emp_code, years, months, qa_score, on_time_share, prior_qa_score, prior_on_time_share, is_alert,
       CAST(coalesce((SELECT max(falling) FROM runs AS r WHERE r.emp_code = p.emp_code AND r.month = p.month), 0) AS INT) AS falling_months
FROM pairs AS p
