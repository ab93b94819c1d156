-- Weekly QA score over the last eight weeks of the work calendar.
WITH week_qa AS (
    SELECT date_idx AS date_week, emp_code,
           CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
    FROM qa_score GROUP BY date_idx, emp_code
), span AS (
    SELECT min(date_idx) AS lo, max(date_idx) AS hi
    FROM (SELECT date_idx FROM wk_chats UNION ALL SELECT date_idx FROM wk_phone
          UNION ALL SELECT date_idx FROM wk_email) AS d
), ref AS (
    SELECT max(week_start) AS ref_week FROM calendar, span WHERE idx BETWEEN lo AND hi
), rows AS (
    SELECT c.week_start, CAST((r.ref_week - c.week_start) // 7 AS INTEGER) AS weeks_ago, q.total_score
    FROM week_qa AS q JOIN calendar AS c ON c.idx = q.date_week CROSS JOIN ref AS r
)
SELECT week_start, weeks_ago, avg(total_score) / 100 AS qa_score, count(*) AS evaluations
FROM rows
WHERE weeks_ago >= 0 AND weeks_ago < 8
GROUP BY week_start, weeks_ago
