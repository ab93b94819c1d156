-- Restricting rows that refer to a Monday calendar key (the renumbered keys);
-- when there are none, the cascading rows that would change.
WITH mapped AS (SELECT idx FROM calendar WHERE days_week = 1),
blocks AS (
    SELECT 'qa_score.date_idx' AS "column", count(*) AS rows FROM qa_score WHERE date_idx IN (SELECT idx FROM mapped)
    UNION ALL SELECT 'wk_chats.date_idx', count(*) FROM wk_chats WHERE date_idx IN (SELECT idx FROM mapped)
    UNION ALL SELECT 'wk_phone.date_idx', count(*) FROM wk_phone WHERE date_idx IN (SELECT idx FROM mapped)
    UNION ALL SELECT 'wk_email.date_idx', count(*) FROM wk_email WHERE date_idx IN (SELECT idx FROM mapped)
), cascades AS (
    SELECT 'agents.hire_date' AS "column", count(*) AS rows FROM agents WHERE hire_date IN (SELECT idx FROM mapped)
    UNION ALL SELECT 'attendances.date_idx', count(*) FROM attendances WHERE date_idx IN (SELECT idx FROM mapped)
)
SELECT 'blocked' AS outcome, "column", rows FROM blocks WHERE rows > 0
UNION ALL
SELECT 'applied', "column", rows FROM cascades WHERE NOT EXISTS (SELECT 1 FROM blocks WHERE rows > 0)
