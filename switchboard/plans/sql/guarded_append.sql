-- Contacts checked as one batch per feed: good and bad rows, and rows each
-- admission mode appends.
WITH roster AS (
    SELECT emp_code, bool_or(lob = 'Chat') AS chat, bool_or(lob = 'Phone') AS phone,
           bool_or(lob = 'Email') AS email, bool_or(coalesce(acct_status > 2, false)) AS blocked
    FROM agents GROUP BY emp_code
), checked AS (
    SELECT 'Chat' AS channel,
           (f.date_idx IS NULL OR f.emp_code IS NULL OR f.catg_id IS NULL OR length(f.emp_code) > 25
            OR NOT coalesce((regexp_full_match(aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                 AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                 AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60), false)
            OR (f.date_idx IS NOT NULL AND f.date_idx NOT IN (SELECT idx FROM calendar))
            OR (f.catg_id IS NOT NULL AND f.catg_id NOT IN (SELECT idx FROM category))
            OR NOT coalesce(r.chat, false) OR coalesce(r.blocked, false)) AS bad
    FROM wk_chats AS f LEFT JOIN roster AS r ON r.emp_code = f.emp_code
    UNION ALL
    SELECT 'Phone' AS channel,
           (f.date_idx IS NULL OR f.emp_code IS NULL OR f.catg_id IS NULL OR length(f.emp_code) > 25
            OR NOT coalesce((regexp_full_match(aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                 AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                 AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60), false)
            OR (f.date_idx IS NOT NULL AND f.date_idx NOT IN (SELECT idx FROM calendar))
            OR (f.catg_id IS NOT NULL AND f.catg_id NOT IN (SELECT idx FROM category))
            OR NOT coalesce(r.phone, false) OR coalesce(r.blocked, false)) AS bad
    FROM wk_phone AS f LEFT JOIN roster AS r ON r.emp_code = f.emp_code
    UNION ALL
    SELECT 'Email' AS channel,
           (f.date_idx IS NULL OR f.emp_code IS NULL OR f.catg_id IS NULL OR length(f.emp_code) > 25
            
            OR (f.date_idx IS NOT NULL AND f.date_idx NOT IN (SELECT idx FROM calendar))
            OR (f.catg_id IS NOT NULL AND f.catg_id NOT IN (SELECT idx FROM category))
            OR NOT coalesce(r.email, false) OR coalesce(r.blocked, false)) AS bad
    FROM wk_email AS f LEFT JOIN roster AS r ON r.emp_code = f.emp_code
), tally AS (
    SELECT channel, count(*) FILTER (WHERE NOT bad) AS accepted, count(*) FILTER (WHERE bad) AS rejected
    FROM checked GROUP BY channel
)
SELECT channel, 'fail' AS mode, accepted, rejected,
       CASE WHEN rejected = 0 THEN accepted ELSE 0 END AS written FROM tally
UNION ALL
SELECT channel, 'quarantine', accepted, rejected, accepted FROM tally
