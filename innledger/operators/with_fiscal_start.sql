-- Both 17 July fiscal starts of every journal-voucher day.
WITH d AS (SELECT DISTINCT CAST(entry_ts AS DATE) AS day FROM journal_vouchers WHERE entry_ts IS NOT NULL)
SELECT day,
       make_date(year(day) - CASE WHEN month(day) >= 7 THEN 0 ELSE 1 END, 7, 17) AS start_this_july,
       make_date(year(day) - CASE WHEN day >= make_date(year(day), 7, 17) THEN 0 ELSE 1 END, 7, 17) AS start_latest
FROM d ORDER BY day
