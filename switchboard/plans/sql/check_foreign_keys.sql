-- Orphan child values per foreign key.
SELECT 'agents.hire_date' AS child, CAST(hire_date AS VARCHAR) AS orphan_value, count(*) AS rows
FROM agents WHERE hire_date IS NOT NULL AND hire_date NOT IN (SELECT idx FROM calendar WHERE idx IS NOT NULL)
GROUP BY hire_date
UNION ALL
SELECT 'attendances.date_idx' AS child, CAST(date_idx AS VARCHAR) AS orphan_value, count(*) AS rows
FROM attendances WHERE date_idx IS NOT NULL AND date_idx NOT IN (SELECT idx FROM calendar WHERE idx IS NOT NULL)
GROUP BY date_idx
UNION ALL
SELECT 'qa_score.date_idx' AS child, CAST(date_idx AS VARCHAR) AS orphan_value, count(*) AS rows
FROM qa_score WHERE date_idx IS NOT NULL AND date_idx NOT IN (SELECT idx FROM calendar WHERE idx IS NOT NULL)
GROUP BY date_idx
UNION ALL
SELECT 'wk_chats.date_idx' AS child, CAST(date_idx AS VARCHAR) AS orphan_value, count(*) AS rows
FROM wk_chats WHERE date_idx IS NOT NULL AND date_idx NOT IN (SELECT idx FROM calendar WHERE idx IS NOT NULL)
GROUP BY date_idx
UNION ALL
SELECT 'wk_phone.date_idx' AS child, CAST(date_idx AS VARCHAR) AS orphan_value, count(*) AS rows
FROM wk_phone WHERE date_idx IS NOT NULL AND date_idx NOT IN (SELECT idx FROM calendar WHERE idx IS NOT NULL)
GROUP BY date_idx
UNION ALL
SELECT 'wk_email.date_idx' AS child, CAST(date_idx AS VARCHAR) AS orphan_value, count(*) AS rows
FROM wk_email WHERE date_idx IS NOT NULL AND date_idx NOT IN (SELECT idx FROM calendar WHERE idx IS NOT NULL)
GROUP BY date_idx
UNION ALL
SELECT 'agents.acct_status' AS child, CAST(acct_status AS VARCHAR) AS orphan_value, count(*) AS rows
FROM agents WHERE acct_status IS NOT NULL AND acct_status NOT IN (SELECT idx FROM account_states WHERE idx IS NOT NULL)
GROUP BY acct_status
UNION ALL
SELECT 'attendances.emp_code' AS child, CAST(emp_code AS VARCHAR) AS orphan_value, count(*) AS rows
FROM attendances WHERE emp_code IS NOT NULL AND emp_code NOT IN (SELECT emp_code FROM agents WHERE emp_code IS NOT NULL)
GROUP BY emp_code
UNION ALL
SELECT 'qa_score.emp_code' AS child, CAST(emp_code AS VARCHAR) AS orphan_value, count(*) AS rows
FROM qa_score WHERE emp_code IS NOT NULL AND emp_code NOT IN (SELECT emp_code FROM agents WHERE emp_code IS NOT NULL)
GROUP BY emp_code
UNION ALL
SELECT 'wk_chats.emp_code' AS child, CAST(emp_code AS VARCHAR) AS orphan_value, count(*) AS rows
FROM wk_chats WHERE emp_code IS NOT NULL AND emp_code NOT IN (SELECT emp_code FROM agents WHERE emp_code IS NOT NULL)
GROUP BY emp_code
UNION ALL
SELECT 'wk_phone.emp_code' AS child, CAST(emp_code AS VARCHAR) AS orphan_value, count(*) AS rows
FROM wk_phone WHERE emp_code IS NOT NULL AND emp_code NOT IN (SELECT emp_code FROM agents WHERE emp_code IS NOT NULL)
GROUP BY emp_code
UNION ALL
SELECT 'wk_email.emp_code' AS child, CAST(emp_code AS VARCHAR) AS orphan_value, count(*) AS rows
FROM wk_email WHERE emp_code IS NOT NULL AND emp_code NOT IN (SELECT emp_code FROM agents WHERE emp_code IS NOT NULL)
GROUP BY emp_code
UNION ALL
SELECT 'wk_chats.catg_id' AS child, CAST(catg_id AS VARCHAR) AS orphan_value, count(*) AS rows
FROM wk_chats WHERE catg_id IS NOT NULL AND catg_id NOT IN (SELECT idx FROM category WHERE idx IS NOT NULL)
GROUP BY catg_id
UNION ALL
SELECT 'wk_phone.catg_id' AS child, CAST(catg_id AS VARCHAR) AS orphan_value, count(*) AS rows
FROM wk_phone WHERE catg_id IS NOT NULL AND catg_id NOT IN (SELECT idx FROM category WHERE idx IS NOT NULL)
GROUP BY catg_id
UNION ALL
SELECT 'wk_email.catg_id' AS child, CAST(catg_id AS VARCHAR) AS orphan_value, count(*) AS rows
FROM wk_email WHERE catg_id IS NOT NULL AND catg_id NOT IN (SELECT idx FROM category WHERE idx IS NOT NULL)
GROUP BY catg_id
