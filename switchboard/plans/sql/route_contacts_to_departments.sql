-- Feed rows by the department of the agent who handled them.
WITH stacked AS (
    SELECT 'Chat' AS feed, emp_code FROM wk_chats UNION ALL SELECT 'Phone', emp_code FROM wk_phone UNION ALL SELECT 'Email', emp_code FROM wk_email
), roster AS (
    SELECT emp_code, list_sort(list_distinct(list(lob))) AS departments FROM agents WHERE lob IN ('Chat', 'Email', 'Phone') GROUP BY emp_code
)
SELECT feed, CASE WHEN list_contains(departments, feed) THEN feed ELSE departments[1] END AS department, count(*) AS contacts
FROM stacked LEFT JOIN roster USING (emp_code)
GROUP BY ALL
