-- Contact-reason share per department and calendar month, with the change
-- of the share from the previous calendar month.
WITH daily AS (
    SELECT department, date_idx, catg_id, count(rating) AS rates
    FROM (
        SELECT 'chats' AS department, date_idx, catg_id, rating FROM wk_chats
        UNION ALL SELECT 'calls', date_idx, catg_id, rating FROM wk_phone
        UNION ALL SELECT 'emails', date_idx, catg_id, rating FROM wk_email
    ) AS stacked
    GROUP BY department, date_idx, catg_id
), per AS (
    SELECT d.department, c.years, c.months, g.category_name, sum(d.rates) AS contacts
    FROM daily AS d JOIN calendar AS c ON c.idx = d.date_idx JOIN category AS g ON g.idx = d.catg_id
    GROUP BY d.department, c.years, c.months, g.category_name
), spine AS (
    SELECT m.years, m.months, m.years * 12 + m.months - 1 AS mk, dp.department, n.category_name
    FROM (SELECT DISTINCT years, months FROM calendar) AS m
    CROSS JOIN (SELECT unnest(['calls', 'chats', 'emails']) AS department) AS dp
    CROSS JOIN (SELECT DISTINCT category_name FROM category) AS n
), cur AS (
    SELECT s.department, s.years, s.months, s.mk, s.category_name,
           CAST(coalesce(p.contacts, 0) AS BIGINT) AS contacts
    FROM spine AS s LEFT JOIN per AS p
      ON p.department = s.department AND p.years = s.years AND p.months = s.months
     AND p.category_name = s.category_name
), shares AS (
    SELECT *, CAST(contacts AS DOUBLE) / nullif(sum(contacts) OVER (PARTITION BY department, mk), 0) AS share
    FROM cur
)
SELECT a.department, a.years, a.months, a.category_name, a.contacts, a.share,
       b.share AS prior_share, a.share - b.share AS share_change
FROM shares AS a LEFT JOIN shares AS b
  ON b.department = a.department AND b.category_name = a.category_name AND b.mk = a.mk - 1
