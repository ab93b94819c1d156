-- Weekly rollup of wk_phone per agent and contact reason: truncated mean handling
-- time over parsable h:m:s values, and counts of ratings 0 and 1.
WITH week_keys AS (
    SELECT idx, max(idx) OVER (PARTITION BY week_start) AS date_week
    FROM calendar WHERE days_week < 6
), parsed AS (
    SELECT k.date_week, f.emp_code, f.catg_id, f.rating,
           CASE WHEN regexp_full_match(f.aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60
                THEN TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) * 3600
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) * 60
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT)
           END AS aht_s
    FROM wk_phone AS f
    JOIN week_keys AS k ON f.date_idx = k.idx
)
SELECT date_week, emp_code AS employee_code, catg_id AS category_type,
       CAST(sum(aht_s) // nullif(count(aht_s), 0) AS BIGINT) AS handling_time,
       count(*) FILTER (WHERE rating = 0) AS csat,
       count(*) FILTER (WHERE rating = 1) AS dsat
FROM parsed
GROUP BY date_week, emp_code, catg_id
