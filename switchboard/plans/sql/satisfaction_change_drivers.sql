-- The monthly change of the satisfaction rate, split by channel and contact reason.
WITH rated AS (
    SELECT c.years, c.months, c.years * 12 + c.months AS month, s.* FROM (
        SELECT 'chats' AS department, date_idx, catg_id, rating FROM wk_chats
        UNION ALL SELECT 'calls', date_idx, catg_id, rating FROM wk_phone
        UNION ALL SELECT 'emails', date_idx, catg_id, rating FROM wk_email) AS s
    JOIN calendar AS c ON c.idx = s.date_idx WHERE rating IS NOT NULL
), sums AS (
    SELECT month, department, coalesce(catg_id, -1) AS catg, count(*) AS n, count(*) FILTER (WHERE rating = 0) AS yes FROM rated GROUP BY ALL
), totals AS (SELECT month, sum(n) AS n, sum(yes) / sum(n) AS rate FROM sums GROUP BY month
), segments AS (
    SELECT m.years, m.months, m.month, s.department, s.catg
    FROM (SELECT DISTINCT years, months, years * 12 + months AS month FROM calendar) AS m
    JOIN (SELECT DISTINCT month, department, catg FROM sums) AS s ON s.month IN (m.month, m.month - 1)
    GROUP BY ALL
), shares AS (
    SELECT g.*, coalesce(a.n, 0) / t.n AS share, coalesce(b.n, 0) / p.n AS prior_share,
           a.yes / a.n AS rate, b.yes / b.n AS prior_rate, t.rate + p.rate AS overall
    FROM segments AS g JOIN totals AS t ON t.month = g.month JOIN totals AS p ON p.month = g.month - 1
    LEFT JOIN sums AS a ON a.month = g.month AND a.department = g.department AND a.catg = g.catg
    LEFT JOIN sums AS b ON b.month = g.month - 1 AND b.department = g.department AND b.catg = g.catg
)
SELECT years, months, department, nullif(catg, -1) AS catg_id, share, prior_share, rate, prior_rate,
       (share - prior_share) * (coalesce(rate, prior_rate) + coalesce(prior_rate, rate) - overall) / 2 AS mix_effect,
       (coalesce(rate, prior_rate) - coalesce(prior_rate, rate)) * (share + prior_share) / 2 AS rate_effect
FROM shares
