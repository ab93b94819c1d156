-- Audits with a score outside 50-100; NULL scores are not out of range.
SELECT date_idx, emp_code, score1, score2
FROM qa_score
WHERE coalesce(score1 < 50 OR score1 > 100, false) OR coalesce(score2 < 50 OR score2 > 100, false)
