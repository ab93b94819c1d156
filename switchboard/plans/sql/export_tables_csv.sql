-- Exported files: name, header line and one data line per stored row.
SELECT 'calendar.csv' AS file,
       'idx,dates,years,months,months_name,days,days_week,days_name,months_ends,quarters,week_start,week_end,weeks,week_year,month_year,ini_month,year_offset,month_offset,week_offset' AS header,
       (SELECT count(*) FROM calendar) AS data_rows
UNION ALL SELECT 'categories.csv', 'idx,category', (SELECT count(*) FROM category)
UNION ALL SELECT 'accts.csv', 'idx,status', (SELECT count(*) FROM account_states)
UNION ALL SELECT 'agents.csv', 'idx,first_name,last_name,emp_code,lob,hire_date,acct_status', (SELECT count(*) FROM agents)
UNION ALL SELECT 'attendance.csv', 'idx,emp_code,lob,attendance_status', (SELECT count(*) FROM attendances)
UNION ALL SELECT 'wk_emails.csv', 'idx,emp_code,catg_idx,rating', (SELECT count(*) FROM wk_email)
UNION ALL SELECT 'wk_calls.csv', 'idx,emp_code,catg_idx,aht,rating', (SELECT count(*) FROM wk_phone)
UNION ALL SELECT 'wk_chats.csv', 'idx,emp_code,catg_idx,aht,rating', (SELECT count(*) FROM wk_chats)
UNION ALL SELECT 'qa_score.csv', 'idx,emp_code,score_1,score_2', (SELECT count(*) FROM qa_score)
