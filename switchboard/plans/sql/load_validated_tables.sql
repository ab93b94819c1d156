-- Rows read, accepted and rejected per table when every rule is checked and
-- children are checked against the accepted parents.
WITH cal AS (
    SELECT *, (idx IS NULL OR dates IS NULL OR years IS NULL OR months IS NULL OR months_name IS NULL
               OR days IS NULL OR days_week IS NULL OR days_name IS NULL OR months_ends IS NULL
               OR quarters IS NULL OR week_start IS NULL OR week_end IS NULL OR weeks IS NULL
               OR week_year IS NULL OR month_year IS NULL OR ini_month IS NULL OR year_offset IS NULL
               OR month_offset IS NULL OR week_offset IS NULL
               OR count(*) OVER (PARTITION BY idx) > 1 AND idx IS NOT NULL
               OR count(*) OVER (PARTITION BY dates) > 1 AND dates IS NOT NULL) AS bad
    FROM calendar
), cat AS (
    SELECT *, (idx IS NULL OR category_name IS NULL OR length(category_name) > 15
               OR count(*) OVER (PARTITION BY idx) > 1 AND idx IS NOT NULL
               OR count(*) OVER (PARTITION BY category_name) > 1 AND category_name IS NOT NULL) AS bad
    FROM category
), st AS (
    SELECT *, (idx IS NULL OR status_type IS NULL OR length(status_type) > 11
               OR count(*) OVER (PARTITION BY idx) > 1 AND idx IS NOT NULL
               OR count(*) OVER (PARTITION BY status_type) > 1 AND status_type IS NOT NULL) AS bad
    FROM account_states
), ag AS (
    SELECT *, (idx IS NULL OR first_name IS NULL OR last_name IS NULL OR emp_code IS NULL OR lob IS NULL
               OR hire_date IS NULL OR acct_status IS NULL
               OR length(first_name) > 50 OR length(last_name) > 50 OR length(emp_code) > 25
               OR length(lob) > 5
               OR count(*) OVER (PARTITION BY idx) > 1 AND idx IS NOT NULL
               OR count(*) OVER (PARTITION BY emp_code) > 1 AND emp_code IS NOT NULL
               OR hire_date IS NOT NULL AND hire_date NOT IN (SELECT idx FROM cal WHERE NOT bad AND idx IS NOT NULL)
               OR acct_status IS NOT NULL AND acct_status NOT IN (SELECT idx FROM st WHERE NOT bad AND idx IS NOT NULL)
              ) AS bad
    FROM agents
), good_cal AS (SELECT idx FROM cal WHERE NOT bad),
good_ag AS (SELECT emp_code, lob, acct_status FROM ag WHERE NOT bad),
att AS (
    SELECT (date_idx IS NULL OR emp_code IS NULL OR lob IS NULL OR attendance_status IS NULL
            OR length(emp_code) > 25 OR length(attendance_status) > 25 OR length(lob) > 5
            OR date_idx IS NOT NULL AND date_idx NOT IN (SELECT idx FROM good_cal)
            OR emp_code IS NOT NULL AND emp_code NOT IN (SELECT emp_code FROM good_ag)) AS bad
    FROM attendances
), qa AS (
    SELECT (date_idx IS NULL OR emp_code IS NULL OR score1 IS NULL OR score2 IS NULL
            OR length(emp_code) > 25
            OR NOT (score1 BETWEEN 50 AND 100) OR NOT (score2 BETWEEN 50 AND 100)
            OR date_idx IS NOT NULL AND date_idx NOT IN (SELECT idx FROM good_cal)
            OR emp_code IS NOT NULL AND emp_code NOT IN (SELECT emp_code FROM good_ag)) AS bad
    FROM qa_score
),
wk_chats AS (
    SELECT (f.contact_id IS NULL OR f.date_idx IS NULL OR f.emp_code IS NULL OR f.catg_id IS NULL
            OR f.received_at IS NULL OR length(f.emp_code) > 25
            OR aht IS NULL OR NOT coalesce((regexp_full_match(aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                  AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                  AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60), false)
            OR f.date_idx IS NOT NULL AND f.date_idx NOT IN (SELECT idx FROM good_cal)
            OR f.catg_id IS NOT NULL AND f.catg_id NOT IN (SELECT idx FROM cat WHERE NOT bad)
            OR f.emp_code IS NOT NULL AND g.emp_code IS NULL
            OR g.lob <> 'Chat' OR g.acct_status > 2) AS bad
    FROM wk_chats AS f LEFT JOIN good_ag AS g ON g.emp_code = f.emp_code
),
wk_phone AS (
    SELECT (f.contact_id IS NULL OR f.date_idx IS NULL OR f.emp_code IS NULL OR f.catg_id IS NULL
            OR f.received_at IS NULL OR length(f.emp_code) > 25
            OR aht IS NULL OR NOT coalesce((regexp_full_match(aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                  AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                  AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60), false)
            OR f.date_idx IS NOT NULL AND f.date_idx NOT IN (SELECT idx FROM good_cal)
            OR f.catg_id IS NOT NULL AND f.catg_id NOT IN (SELECT idx FROM cat WHERE NOT bad)
            OR f.emp_code IS NOT NULL AND g.emp_code IS NULL
            OR g.lob <> 'Phone' OR g.acct_status > 2) AS bad
    FROM wk_phone AS f LEFT JOIN good_ag AS g ON g.emp_code = f.emp_code
),
wk_email AS (
    SELECT (f.contact_id IS NULL OR f.date_idx IS NULL OR f.emp_code IS NULL OR f.catg_id IS NULL
            OR f.received_at IS NULL OR length(f.emp_code) > 25
            
            OR f.date_idx IS NOT NULL AND f.date_idx NOT IN (SELECT idx FROM good_cal)
            OR f.catg_id IS NOT NULL AND f.catg_id NOT IN (SELECT idx FROM cat WHERE NOT bad)
            OR f.emp_code IS NOT NULL AND g.emp_code IS NULL
            OR g.lob <> 'Email' OR g.acct_status > 2) AS bad
    FROM wk_email AS f LEFT JOIN good_ag AS g ON g.emp_code = f.emp_code
),
checked AS (
    SELECT 'calendar' AS "table", bad FROM cal
    UNION ALL SELECT 'category', bad FROM cat
    UNION ALL SELECT 'account_states', bad FROM st
    UNION ALL SELECT 'agents', bad FROM ag
    UNION ALL SELECT 'attendances', bad FROM att
    UNION ALL SELECT 'qa_score', bad FROM qa
    UNION ALL SELECT 'wk_chats', bad FROM wk_chats
    UNION ALL SELECT 'wk_phone', bad FROM wk_phone
    UNION ALL SELECT 'wk_email', bad FROM wk_email
)
SELECT "table", count(*) AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_accepted,
       count(*) FILTER (WHERE bad) AS rows_rejected
FROM checked GROUP BY "table"
