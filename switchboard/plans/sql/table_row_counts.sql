-- Stored rows of each table.
SELECT 'calendar' AS "table", count(*) AS row_count FROM calendar
UNION ALL SELECT 'category', count(*) FROM category
UNION ALL SELECT 'account_states', count(*) FROM account_states
UNION ALL SELECT 'agents', count(*) FROM agents
UNION ALL SELECT 'attendances', count(*) FROM attendances
UNION ALL SELECT 'qa_score', count(*) FROM qa_score
UNION ALL SELECT 'wk_chats', count(*) FROM wk_chats
UNION ALL SELECT 'wk_phone', count(*) FROM wk_phone
UNION ALL SELECT 'wk_email', count(*) FROM wk_email
