-- Every audited agent ranked by mean QA score, ties sharing a rank.
WITH week_qa AS (
    SELECT date_idx AS date_week, emp_code,
           CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
    FROM qa_score GROUP BY date_idx, emp_code
), per AS (
    SELECT emp_code, avg(total_score) / 100 AS qa_score, count(*) AS evaluations
    FROM week_qa GROUP BY emp_code HAVING avg(total_score) IS NOT NULL
)
SELECT emp_code, qa_score, evaluations, CAST(rank() OVER (ORDER BY qa_score DESC) AS INTEGER) AS rank
FROM per
