-- Parent keys still referenced by child rows.
SELECT 'calendar.idx' AS parent, key_value, count(*) AS referencing_rows
FROM (SELECT CAST(hire_date AS VARCHAR) AS key_value FROM agents WHERE hire_date IS NOT NULL UNION ALL SELECT CAST(date_idx AS VARCHAR) AS key_value FROM attendances WHERE date_idx IS NOT NULL UNION ALL SELECT CAST(date_idx AS VARCHAR) AS key_value FROM qa_score WHERE date_idx IS NOT NULL UNION ALL SELECT CAST(date_idx AS VARCHAR) AS key_value FROM wk_chats WHERE date_idx IS NOT NULL UNION ALL SELECT CAST(date_idx AS VARCHAR) AS key_value FROM wk_phone WHERE date_idx IS NOT NULL UNION ALL SELECT CAST(date_idx AS VARCHAR) AS key_value FROM wk_email WHERE date_idx IS NOT NULL) AS refs
WHERE key_value IN (SELECT CAST(idx AS VARCHAR) FROM calendar)
GROUP BY key_value
UNION ALL
SELECT 'account_states.idx' AS parent, key_value, count(*) AS referencing_rows
FROM (SELECT CAST(acct_status AS VARCHAR) AS key_value FROM agents WHERE acct_status IS NOT NULL) AS refs
WHERE key_value IN (SELECT CAST(idx AS VARCHAR) FROM account_states)
GROUP BY key_value
UNION ALL
SELECT 'agents.emp_code' AS parent, key_value, count(*) AS referencing_rows
FROM (SELECT CAST(emp_code AS VARCHAR) AS key_value FROM attendances WHERE emp_code IS NOT NULL UNION ALL SELECT CAST(emp_code AS VARCHAR) AS key_value FROM qa_score WHERE emp_code IS NOT NULL UNION ALL SELECT CAST(emp_code AS VARCHAR) AS key_value FROM wk_chats WHERE emp_code IS NOT NULL UNION ALL SELECT CAST(emp_code AS VARCHAR) AS key_value FROM wk_phone WHERE emp_code IS NOT NULL UNION ALL SELECT CAST(emp_code AS VARCHAR) AS key_value FROM wk_email WHERE emp_code IS NOT NULL) AS refs
WHERE key_value IN (SELECT CAST(emp_code AS VARCHAR) FROM agents)
GROUP BY key_value
UNION ALL
SELECT 'category.idx' AS parent, key_value, count(*) AS referencing_rows
FROM (SELECT CAST(catg_id AS VARCHAR) AS key_value FROM wk_chats WHERE catg_id IS NOT NULL UNION ALL SELECT CAST(catg_id AS VARCHAR) AS key_value FROM wk_phone WHERE catg_id IS NOT NULL UNION ALL SELECT CAST(catg_id AS VARCHAR) AS key_value FROM wk_email WHERE catg_id IS NOT NULL) AS refs
WHERE key_value IN (SELECT CAST(idx AS VARCHAR) FROM category)
GROUP BY key_value
