-- BS triples from the night audit converted to Gregorian dates, with invalid and future flags.
WITH yrs AS (SELECT CAST(y AS INTEGER) AS bs_year,
                 ((y - 56) % 4 = 0 AND (y - 56) % 100 <> 0) OR (y - 56) % 400 = 0 AS leap
          FROM range(2040, 2101) t(y)),
mon AS (SELECT bs_year, CAST(m AS INTEGER) AS bs_month,
               [31, 31, 32, 31, 31, 31, 30, 29, 30, 29, 30, 30][m] + CASE WHEN m = 11 AND leap THEN 1 ELSE 0 END AS days
        FROM yrs, range(1, 13) t(m)),
months AS (SELECT bs_year, bs_month, days,
                  CAST(make_date(bs_year - 57, 4, 14) + INTERVAL (coalesce(sum(days) OVER (PARTITION BY bs_year ORDER BY bs_month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) DAY AS DATE) AS start_date
           FROM mon),
cal AS (SELECT CAST(start_date + INTERVAL (k) DAY AS DATE) AS day, bs_year, bs_month, CAST(k + 1 AS INTEGER) AS bs_day, start_date AS month_start
        FROM months, range(0, 32) t(k) WHERE k < days),
tr AS (SELECT audit_ts, CAST(2080 + occupied % 3 AS INTEGER) AS bs_year, CAST(arrivals % 14 AS INTEGER) AS bs_month,
              CAST(pax % 34 AS INTEGER) AS bs_day FROM night_audit),
conv AS (SELECT tr.*, CASE WHEN tr.bs_day BETWEEN 1 AND m.days THEN CAST(m.start_date + INTERVAL (tr.bs_day - 1) DAY AS DATE) END AS ad_date
         FROM tr LEFT JOIN months m ON m.bs_year = tr.bs_year AND m.bs_month = tr.bs_month)
SELECT audit_ts, bs_year, bs_month, bs_day, ad_date,
       CASE WHEN ad_date IS NULL THEN 'invalid' WHEN ad_date > DATE '2025-06-30' THEN 'future' END AS error
FROM conv
