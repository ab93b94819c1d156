-- Contacts by unknown agents or agents of another line of business.
SELECT 'Chat' AS channel, emp_code, count(*) AS contacts,
       'Agent is not in the "Chat" department' AS message
FROM wk_chats AS f
WHERE NOT EXISTS (SELECT 1 FROM agents AS a WHERE a.emp_code = f.emp_code AND a.lob = 'Chat')
GROUP BY emp_code
UNION ALL
SELECT 'Phone' AS channel, emp_code, count(*) AS contacts,
       'Agent is not in the "Phone" department' AS message
FROM wk_phone AS f
WHERE NOT EXISTS (SELECT 1 FROM agents AS a WHERE a.emp_code = f.emp_code AND a.lob = 'Phone')
GROUP BY emp_code
UNION ALL
SELECT 'Email' AS channel, emp_code, count(*) AS contacts,
       'Agent is not in the "Email" department' AS message
FROM wk_email AS f
WHERE NOT EXISTS (SELECT 1 FROM agents AS a WHERE a.emp_code = f.emp_code AND a.lob = 'Email')
GROUP BY emp_code
