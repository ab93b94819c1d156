-- The three feeds as one typed contact table, handling time in seconds.
WITH voice AS (
    SELECT 'Chat' AS channel, * FROM wk_chats
    UNION ALL BY NAME SELECT 'Phone' AS channel, * FROM wk_phone
)
SELECT channel, contact_id, date_idx, emp_code, catg_id,
       CASE WHEN regexp_full_match(aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
             AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
             AND TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60
            THEN TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) * 3600
               + TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) * 60
               + TRY_CAST(regexp_extract(aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT)
       END AS aht_seconds,
       rating, received_at
FROM voice
UNION ALL
SELECT 'Email', contact_id, date_idx, emp_code, catg_id, NULL, rating, received_at
FROM wk_email
