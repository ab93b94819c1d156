-- Key values held by two or more rows; NULL values are ignored.
SELECT 'calendar' AS "table", 'idx' AS key, CAST(idx AS VARCHAR) AS key_value, count(*) AS rows
FROM calendar WHERE idx IS NOT NULL GROUP BY idx HAVING count(*) > 1
UNION ALL
SELECT 'calendar', 'dates', CAST(dates AS VARCHAR), count(*)
FROM calendar WHERE dates IS NOT NULL GROUP BY dates HAVING count(*) > 1
UNION ALL
SELECT 'category', 'idx', CAST(idx AS VARCHAR), count(*)
FROM category WHERE idx IS NOT NULL GROUP BY idx HAVING count(*) > 1
UNION ALL
SELECT 'category', 'category_name', category_name, count(*)
FROM category WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1
UNION ALL
SELECT 'account_states', 'idx', CAST(idx AS VARCHAR), count(*)
FROM account_states WHERE idx IS NOT NULL GROUP BY idx HAVING count(*) > 1
UNION ALL
SELECT 'account_states', 'status_type', status_type, count(*)
FROM account_states WHERE status_type IS NOT NULL GROUP BY status_type HAVING count(*) > 1
UNION ALL
SELECT 'agents', 'idx', CAST(idx AS VARCHAR), count(*)
FROM agents WHERE idx IS NOT NULL GROUP BY idx HAVING count(*) > 1
UNION ALL
SELECT 'agents', 'emp_code', emp_code, count(*)
FROM agents WHERE emp_code IS NOT NULL GROUP BY emp_code HAVING count(*) > 1
UNION ALL
SELECT 'qa_score', 'date_idx|emp_code', CAST(date_idx AS VARCHAR) || '|' || emp_code, count(*)
FROM qa_score WHERE date_idx IS NOT NULL AND emp_code IS NOT NULL
GROUP BY date_idx, emp_code HAVING count(*) > 1
