-- Weekly email rollup per agent and contact reason.
WITH week_keys AS (
    SELECT idx, max(idx) OVER (PARTITION BY week_start) AS date_week
    FROM calendar WHERE days_week < 6
)
SELECT k.date_week, f.emp_code AS employee_code, f.catg_id AS category_type,
       count(*) FILTER (WHERE f.rating = 0) AS csat,
       count(*) FILTER (WHERE f.rating = 1) AS dsat
FROM wk_email AS f
JOIN week_keys AS k ON f.date_idx = k.idx
GROUP BY k.date_week, f.emp_code, f.catg_id
