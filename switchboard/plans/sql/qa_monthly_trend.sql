-- Monthly QA score beside the previous month's, with evaluations.
WITH week_qa AS (
    SELECT date_idx AS date_week, emp_code,
           CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
    FROM qa_score GROUP BY date_idx, emp_code
), months AS (SELECT DISTINCT years, months, years * 12 + months - 1 AS mk FROM calendar),
per AS (
    SELECT c.years, c.months, avg(total_score) / 100 AS qa_score, count(*) AS evaluations
    FROM week_qa AS q JOIN calendar AS c ON c.idx = q.date_week GROUP BY c.years, c.months
), cur AS (
    SELECT m.years, m.months, m.mk, p.qa_score, coalesce(p.evaluations, 0) AS evaluations
    FROM months AS m LEFT JOIN per AS p ON p.years = m.years AND p.months = m.months
)
SELECT a.years, a.months, a.qa_score, b.qa_score AS prior_qa_score, a.evaluations
FROM cur AS a LEFT JOIN cur AS b ON b.mk = a.mk - 1
