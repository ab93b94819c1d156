-- Monthly overview: volumes with change, handling times, overall rate, QA.
WITH week_keys AS (
    SELECT idx, week_start, max(idx) OVER (PARTITION BY week_start) AS date_week
    FROM calendar WHERE days_week < 6
), weekly AS (
    SELECT channel, date_week, employee_code, category_type,
           CAST(sum(aht_s) // nullif(count(aht_s), 0) AS BIGINT) AS handling_time,
           count(*) FILTER (WHERE rating = 0) AS csat,
           count(*) FILTER (WHERE rating = 1) AS dsat
    FROM (
        SELECT 'calls' AS channel, k.date_week, f.emp_code AS employee_code, f.catg_id AS category_type,
               f.rating, CASE WHEN regexp_full_match(f.aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60
                THEN TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) * 3600
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) * 60
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT)
           END AS aht_s
        FROM wk_phone AS f JOIN week_keys AS k ON f.date_idx = k.idx
        UNION ALL
        SELECT 'chats', k.date_week, f.emp_code, f.catg_id, f.rating, CASE WHEN regexp_full_match(f.aht, '\s*[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*')
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) < 60
                 AND TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) < 60
                THEN TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) * 3600
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) * 60
                   + TRY_CAST(regexp_extract(f.aht, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT)
           END
        FROM wk_chats AS f JOIN week_keys AS k ON f.date_idx = k.idx
        UNION ALL
        SELECT 'emails', k.date_week, f.emp_code, f.catg_id, f.rating, NULL
        FROM wk_email AS f JOIN week_keys AS k ON f.date_idx = k.idx
    ) AS rows
    GROUP BY channel, date_week, employee_code, category_type
), daily AS (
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
), week_qa AS (
    SELECT date_idx AS date_week, emp_code,
           CAST(round(sum(score1 + score2) / 2) AS BIGINT) AS total_score
    FROM qa_score GROUP BY date_idx, emp_code
),
months AS (SELECT DISTINCT years, months, years * 12 + months - 1 AS mk FROM calendar),
per_month AS (
    SELECT c.years, c.months,
           sum(csat + dsat) FILTER (WHERE channel = 'calls') AS calls,
           sum(csat + dsat) FILTER (WHERE channel = 'chats') AS chats,
           sum(csat + dsat) FILTER (WHERE channel = 'emails') AS emails,
           avg(handling_time) FILTER (WHERE channel = 'calls') AS aht_calls,
           avg(handling_time) FILTER (WHERE channel = 'chats') AS aht_chats
    FROM weekly AS w JOIN calendar AS c ON c.idx = w.date_week
    GROUP BY c.years, c.months
), rate AS (
    SELECT c.years, c.months, CAST(sum(yes_rate) AS DOUBLE) / nullif(sum(rates), 0) AS all_rate
    FROM daily AS d JOIN calendar AS c ON c.idx = d.date_idx GROUP BY c.years, c.months
), qa AS (
    SELECT c.years, c.months, avg(total_score) / 100 AS qa_score
    FROM week_qa AS q JOIN calendar AS c ON c.idx = q.date_week GROUP BY c.years, c.months
), cur AS (
    SELECT m.years, m.months, m.mk,
           CAST(coalesce(p.calls, 0) AS BIGINT) AS calls,
           CAST(coalesce(p.chats, 0) AS BIGINT) AS chats,
           CAST(coalesce(p.emails, 0) AS BIGINT) AS emails,
           p.aht_calls, p.aht_chats, r.all_rate, q.qa_score
    FROM months AS m
    LEFT JOIN per_month AS p ON p.years = m.years AND p.months = m.months
    LEFT JOIN rate AS r ON r.years = m.years AND r.months = m.months
    LEFT JOIN qa AS q ON q.years = m.years AND q.months = m.months
)
SELECT a.years, a.months, a.calls, a.chats, a.emails,
       a.calls - b.calls AS calls_change, a.chats - b.chats AS chats_change,
       a.emails - b.emails AS emails_change,
       a.aht_calls, a.aht_chats, a.all_rate, a.qa_score
FROM cur AS a LEFT JOIN cur AS b ON b.mk = a.mk - 1
