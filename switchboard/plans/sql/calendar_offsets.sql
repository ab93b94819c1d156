-- Year, month and week distance of each day from the calendar's latest period.
SELECT idx,
       CAST(years - max(years) OVER () AS INTEGER) AS year_offset,
       CAST(months - max(months) OVER () AS INTEGER) AS month_offset,
       CAST((week_start - max(week_start) OVER ()) // 7 AS INTEGER) AS week_offset
FROM calendar
