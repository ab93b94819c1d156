-- Quality score, gap to perfect and evaluations per month.
WITH week_qa AS (
    SELECT date_idx AS date_week, emp_code,
           CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
    FROM qa_score GROUP BY date_idx, emp_code
)
SELECT c.years, c.months, avg(total_score) / 100 AS qa_score,
       1 - coalesce(avg(total_score) / 100, 0) AS qa_gap, count(*) AS evaluations
FROM week_qa AS q JOIN calendar AS c ON c.idx = q.date_week
GROUP BY c.years, c.months
