-- Half the summed scores per audit day and agent, halves away from zero.
SELECT date_idx AS date_week, emp_code,
       CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
FROM qa_score
GROUP BY date_idx, emp_code
