-- Contacts by agents on vacation, deactivated or inactive.
SELECT 'Chat' AS channel, emp_code, count(*) AS contacts,
       'Agent ' || emp_code || ' is deactivated and cannot be used for production' AS message
FROM wk_chats AS f
WHERE EXISTS (SELECT 1 FROM agents AS a WHERE a.emp_code = f.emp_code AND a.acct_status > 2)
GROUP BY emp_code
UNION ALL
SELECT 'Phone' AS channel, emp_code, count(*) AS contacts,
       'Agent ' || emp_code || ' is deactivated and cannot be used for production' AS message
FROM wk_phone AS f
WHERE EXISTS (SELECT 1 FROM agents AS a WHERE a.emp_code = f.emp_code AND a.acct_status > 2)
GROUP BY emp_code
UNION ALL
SELECT 'Email' AS channel, emp_code, count(*) AS contacts,
       'Agent ' || emp_code || ' is deactivated and cannot be used for production' AS message
FROM wk_email AS f
WHERE EXISTS (SELECT 1 FROM agents AS a WHERE a.emp_code = f.emp_code AND a.acct_status > 2)
GROUP BY emp_code
