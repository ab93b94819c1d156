-- QA score per line of business plus an all-teams total.
WITH week_qa AS (
    SELECT date_idx AS date_week, emp_code,
           CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
    FROM qa_score GROUP BY date_idx, emp_code
), pairs AS (SELECT DISTINCT emp_code, lob FROM agents)
SELECT p.lob AS team, avg(q.total_score) / 100 AS qa_score, count(*) AS evaluations
FROM week_qa AS q JOIN pairs AS p ON p.emp_code = q.emp_code
GROUP BY p.lob
UNION ALL
SELECT 'All', avg(total_score) / 100, count(*)
FROM week_qa WHERE emp_code IN (SELECT emp_code FROM agents)
