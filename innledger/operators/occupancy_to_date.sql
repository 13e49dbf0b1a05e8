-- Month- and fiscal-year-to-date room nights against 27 rooms, end frozen at the reporting day.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false), yrs AS (SELECT CAST(y AS INTEGER) AS bs_year,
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
pdays AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
ref_day AS (SELECT bs_year AS ay, bs_month AS am, CASE WHEN bs_month >= 4 THEN bs_year ELSE bs_year - 1 END AS afy FROM cal WHERE day = DATE '2025-06-30'),
per AS (
  SELECT pd.day, c.bs_year, c.bs_month, c.month_start AS mtd_start,
         CASE WHEN c.bs_year = ref_day.ay AND c.bs_month = ref_day.am THEN DATE '2025-06-30' ELSE pd.day END AS mtd_end,
         CASE WHEN c.bs_month >= 4 THEN c.bs_year ELSE c.bs_year - 1 END AS fy_year,
         (SELECT start_date FROM months WHERE months.bs_year = (CASE WHEN c.bs_month >= 4 THEN c.bs_year ELSE c.bs_year - 1 END) AND months.bs_month = 4) AS fy_start,
         CASE WHEN (CASE WHEN c.bs_month >= 4 THEN c.bs_year ELSE c.bs_year - 1 END) = ref_day.afy THEN DATE '2025-06-30' ELSE pd.day END AS fy_end
  FROM pdays pd LEFT JOIN cal c ON c.day = pd.day, ref_day),
rn AS (SELECT day, count(*) AS n FROM lb WHERE code = 'RC' AND room_no IS NOT NULL GROUP BY day),
x AS (SELECT per.day,
             (SELECT coalesce(sum(n), 0) FROM rn WHERE rn.day BETWEEN per.mtd_start AND per.mtd_end) AS mtd_room_nights,
             27 * (date_diff('day', mtd_start, mtd_end) + 1) AS mtd_available,
             (SELECT coalesce(sum(n), 0) FROM rn WHERE rn.day BETWEEN per.fy_start AND per.fy_end) AS fy_room_nights,
             27 * (date_diff('day', fy_start, fy_end) + 1) AS fy_available
      FROM per)
SELECT day, mtd_room_nights, mtd_available, CASE WHEN (mtd_available) = 0 THEN 0.0 ELSE CAST((((mtd_room_nights) * 1000) // (mtd_available) + CASE WHEN 2 * (((mtd_room_nights) * 1000) % (mtd_available)) > (mtd_available) OR (2 * (((mtd_room_nights) * 1000) % (mtd_available)) = (mtd_available) AND ((mtd_room_nights) * 1000) // (mtd_available) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS mtd_pct,
       fy_room_nights, fy_available, CASE WHEN (fy_available) = 0 THEN 0.0 ELSE CAST((((fy_room_nights) * 1000) // (fy_available) + CASE WHEN 2 * (((fy_room_nights) * 1000) % (fy_available)) > (fy_available) OR (2 * (((fy_room_nights) * 1000) % (fy_available)) = (fy_available) AND ((fy_room_nights) * 1000) // (fy_available) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS fy_pct
FROM x ORDER BY day
