-- Rated totals per department rendered compactly.
WITH daily AS (
    SELECT department, date_idx, catg_id,
           count(*) FILTER (WHERE rating = 0) AS yes_rate,
           count(*) FILTER (WHERE rating = 1) AS no_rate,
           count(rating) AS rates
    FROM (
        SELECT 'chats' AS department, date_idx, catg_id, rating FROM wk_chats
        UNION ALL SELECT 'calls', date_idx, catg_id, rating FROM wk_phone
        UNION ALL SELECT 'emails', date_idx, catg_id, rating FROM wk_email
    ) AS stacked
    GROUP BY department, date_idx, catg_id
), totals AS (
    SELECT department, CAST(sum(rates) AS BIGINT) AS total FROM daily GROUP BY department
), scaled AS (
    SELECT department, total,
           CASE WHEN abs(total) >= 1000000000 THEN 1000000000
                WHEN abs(total) >= 1000000 THEN 1000000
                WHEN abs(total) >= 1000 THEN 1000 END AS unit,
           CASE WHEN abs(total) >= 1000000000 THEN ' MM'
                WHEN abs(total) >= 1000000 THEN ' M'
                WHEN abs(total) >= 1000 THEN ' K' END AS suffix
    FROM totals
)
SELECT department, total,
       CASE WHEN unit IS NULL THEN format('{:,}', total)
            ELSE (CASE WHEN total < 0 THEN '-' ELSE '' END)
                 || format('{:,}', ((abs(total) * 20 + unit) // (2 * unit)) // 10) || '.'
                 || CAST(((abs(total) * 20 + unit) // (2 * unit)) % 10 AS VARCHAR) || suffix
       END AS label
FROM scaled
