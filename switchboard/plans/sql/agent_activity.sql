-- Each roster row with hire day, line of business, state and monthly contacts.
WITH history AS (
    SELECT f.emp_code, c.years, c.months, count(*) AS contacts
    FROM (SELECT emp_code, date_idx FROM wk_chats UNION ALL SELECT emp_code, date_idx FROM wk_phone
          UNION ALL SELECT emp_code, date_idx FROM wk_email) AS f
    JOIN calendar AS c ON c.idx = f.date_idx
    GROUP BY f.emp_code, c.years, c.months
)
SELECT a.idx AS agent_idx, a.emp_code, a.lob, c.dates AS hire_day, s.status_type,
       h.years, h.months, coalesce(h.contacts, 0) AS contacts
FROM agents AS a
LEFT JOIN calendar AS c ON c.idx = a.hire_date
LEFT JOIN account_states AS s ON s.idx = a.acct_status
LEFT JOIN history AS h ON h.emp_code = a.emp_code
