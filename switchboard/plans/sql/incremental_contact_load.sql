-- The curated contact table after all arrival batches: one row per contact
-- with its latest delivery's values.
WITH rows AS (
    SELECT 'Chat' AS channel, contact_id, date_idx, emp_code, catg_id, aht, rating, received_at FROM wk_chats
    UNION ALL SELECT 'Phone', contact_id, date_idx, emp_code, catg_id, aht, rating, received_at FROM wk_phone
    UNION ALL SELECT 'Email', contact_id, date_idx, emp_code, catg_id, NULL, rating, received_at FROM wk_email
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel, contact_id ORDER BY received_at DESC) AS rn
    FROM rows
)
SELECT channel, contact_id, date_idx, emp_code, catg_id,
       CASE WHEN (regexp_full_match(aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                 AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                 AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60)
            THEN TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) * 3600
               + TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) * 60
               + TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) END AS aht_seconds,
       rating, received_at
FROM ranked WHERE rn = 1
