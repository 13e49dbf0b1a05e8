-- The daily occupancy report with month and fiscal-year figures to the day.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false), s AS (
  SELECT stay_id, reservation_id, room_id, upper(trim(room_type, (SELECT s FROM ws))) AS room_type, arrival_ts, departure_ts, pax,
         upper(trim(plan, (SELECT s FROM ws))) AS plan, rate, upper(trim(status, (SELECT s FROM ws))) AS status, checked_in
  FROM stays), yrs AS (SELECT CAST(y AS INTEGER) AS bs_year,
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
        FROM months, range(0, 32) t(k) WHERE k < days), pdays AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)), ref_day AS (SELECT bs_year AS ay, bs_month AS am, CASE WHEN bs_month >= 4 THEN bs_year ELSE bs_year - 1 END AS afy FROM cal WHERE day = DATE '2025-06-30'),
per AS (
  SELECT pd.day, c.bs_year, c.bs_month, c.month_start AS mtd_start,
         CASE WHEN c.bs_year = ref_day.ay AND c.bs_month = ref_day.am THEN DATE '2025-06-30' ELSE pd.day END AS mtd_end,
         CASE WHEN c.bs_month >= 4 THEN c.bs_year ELSE c.bs_year - 1 END AS fy_year,
         (SELECT start_date FROM months WHERE months.bs_year = (CASE WHEN c.bs_month >= 4 THEN c.bs_year ELSE c.bs_year - 1 END) AND months.bs_month = 4) AS fy_start,
         CASE WHEN (CASE WHEN c.bs_month >= 4 THEN c.bs_year ELSE c.bs_year - 1 END) = ref_day.afy THEN DATE '2025-06-30' ELSE pd.day END AS fy_end
  FROM pdays pd LEFT JOIN cal c ON c.day = pd.day, ref_day), rcd AS (SELECT day, count(*) AS rc_rows, count(room_no) AS rc_rooms FROM lb WHERE code = 'RC' GROUP BY day),
cashd AS (SELECT day, sum(coalesce(total, 0)) AS cash FROM lb WHERE pay_mode = 1 GROUP BY day),
cap AS (SELECT (SELECT CASE WHEN count(*) = 0 THEN 27 ELSE count(*) END FROM rooms) AS capacity),
ok AS (SELECT * FROM s WHERE status IS NOT NULL AND status <> 'X'),
px AS (SELECT d.day, (SELECT coalesce(sum(coalesce(pax, 1)), 0) FROM ok WHERE ok.departure_ts IS NOT NULL
                        AND d.day BETWEEN CAST(ok.arrival_ts AS DATE) AND CAST(ok.departure_ts AS DATE)) AS pax,
              (SELECT count(DISTINCT room_id) FROM ok WHERE CAST(ok.departure_ts AS DATE) = d.day) AS checkouts
       FROM (SELECT CAST(x AS DATE) AS day FROM range(DATE '2023-06-30', DATE '2025-07-01', INTERVAL 1 DAY) t(x)) d),
x AS (
  SELECT per.day, cap.capacity,
         coalesce((SELECT rc_rows FROM rcd WHERE rcd.day = per.day), 0) AS rooms,
         coalesce((SELECT rc_rows FROM rcd WHERE rcd.day = per.day - INTERVAL 1 DAY), 0) AS prev_rooms,
         (SELECT pax FROM px WHERE px.day = per.day) AS pax,
         (SELECT pax FROM px WHERE px.day = per.day - INTERVAL 1 DAY) AS prev_pax,
         (SELECT checkouts FROM px WHERE px.day = per.day) AS checkouts,
         (SELECT checkouts FROM px WHERE px.day = per.day - INTERVAL 1 DAY) AS prev_checkouts,
         coalesce((SELECT cash FROM cashd WHERE cashd.day = per.day), 0) AS cash,
         coalesce((SELECT cash FROM cashd WHERE cashd.day = per.day - INTERVAL 1 DAY), 0) AS prev_cash,
         (SELECT coalesce(sum(rc_rows), 0) FROM rcd WHERE rcd.day BETWEEN per.mtd_start AND per.day) AS mtd_rn,
         cap.capacity * (date_diff('day', per.mtd_start, per.day) + 1) AS mtd_total,
         (SELECT coalesce(sum(rc_rows), 0) FROM rcd WHERE rcd.day BETWEEN per.fy_start AND per.day) AS fy_rn,
         cap.capacity * (date_diff('day', per.fy_start, per.day) + 1) AS fy_total
  FROM per, cap)
SELECT day, rooms, prev_rooms, CASE WHEN (capacity) = 0 THEN 0.0 ELSE CAST((((rooms) * 1000) // (capacity) + CASE WHEN 2 * (((rooms) * 1000) % (capacity)) > (capacity) OR (2 * (((rooms) * 1000) % (capacity)) = (capacity) AND ((rooms) * 1000) // (capacity) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS pct, pax, prev_pax, checkouts, prev_checkouts, cash, prev_cash,
       mtd_rn, mtd_total, CASE WHEN (mtd_total) = 0 THEN 0.0 ELSE CAST((((mtd_rn) * 1000) // (mtd_total) + CASE WHEN 2 * (((mtd_rn) * 1000) % (mtd_total)) > (mtd_total) OR (2 * (((mtd_rn) * 1000) % (mtd_total)) = (mtd_total) AND ((mtd_rn) * 1000) // (mtd_total) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS mtd_pct, fy_rn, fy_total, CASE WHEN (fy_total) = 0 THEN 0.0 ELSE CAST((((fy_rn) * 1000) // (fy_total) + CASE WHEN 2 * (((fy_rn) * 1000) % (fy_total)) > (fy_total) OR (2 * (((fy_rn) * 1000) % (fy_total)) = (fy_total) AND ((fy_rn) * 1000) // (fy_total) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS fy_pct
FROM x ORDER BY day
