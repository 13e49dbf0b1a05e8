-- The operations dashboard for every day of the window.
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
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-06-30', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
agg AS (
  SELECT day,
    sum(CASE WHEN code = 'RC' THEN coalesce(room_charge, 0) * CASE WHEN (currency IS NOT NULL AND currency <> 'NRS') THEN coalesce(fx_rate, 1) ELSE 1 END END) AS room,
    sum(CASE WHEN code = 'RC' THEN coalesce(plan_amount, 0) * CASE WHEN (currency IS NOT NULL AND currency <> 'NRS') THEN coalesce(fx_rate, 1) ELSE 1 END END) AS meal_plan,
    sum(CASE WHEN code = 'RES' THEN coalesce(total, 0) END) AS food,
    sum(CASE WHEN code = 'BAR' THEN coalesce(total, 0) END) AS beverage,
    sum(CASE WHEN code = 'SPA' THEN coalesce(total, 0) END) AS spa,
    sum(CASE WHEN code = 'LAU' THEN coalesce(total, 0) END) AS laundry,
    sum(CASE WHEN code = 'MIS' THEN coalesce(total, 0) END) AS misc
  FROM lb GROUP BY day),
e AS (
  SELECT d.day, coalesce(room, 0) AS room, coalesce(meal_plan, 0) AS meal_plan, coalesce(food, 0) AS food,
         coalesce(beverage, 0) AS beverage, coalesce(spa, 0) AS spa, coalesce(laundry, 0) AS laundry, coalesce(misc, 0) AS misc
  FROM days d LEFT JOIN agg USING (day)),
tot AS (SELECT day, round_even(room, 2) + round_even(meal_plan, 2) + round_even(food, 2) + round_even(beverage, 2) + round_even(spa, 2) + round_even(laundry, 2) + round_even(misc, 2) AS total FROM e),
rack AS (SELECT count(CASE WHEN status = 0 THEN 1 END) AS occupied, count(CASE WHEN status = 1 THEN 1 END) AS vacant,
                count(CASE WHEN status = 2 THEN 1 END) AS dirty, count(CASE WHEN status IN (3, 6) THEN 1 END) AS ooo FROM rooms),
o AS (SELECT * FROM s WHERE status = 'OPEN' AND reservation_id IN (SELECT reservation_id FROM reservations)),
ranked AS (SELECT *, CAST(audit_ts AS DATE) AS aday,
                  row_number() OVER (PARTITION BY CAST(audit_ts AS DATE) ORDER BY audit_ts, arrivals NULLS FIRST, pax NULLS FIRST, occupied NULLS FIRST) AS rn
           FROM night_audit),
au AS (SELECT aday AS day, arrivals, pax,
              CASE WHEN occupied IS NOT NULL AND occupied <> 0 THEN occupied WHEN arrivals IS NOT NULL THEN arrivals ELSE 0 END AS rooms
       FROM ranked WHERE rn = 1)
SELECT per.day,
       strftime(per.day, '%A, %B %d, %Y') AS day_label,
       CAST(c.bs_day AS VARCHAR) || ' ' || ['Baisakh', 'Jestha', 'Ashadh', 'Shrawan', 'Bhadra', 'Ashwin', 'Kartik', 'Mangsir', 'Poush', 'Magh', 'Falgun', 'Chaitra'][c.bs_month] || ' ' || CAST(c.bs_year AS VARCHAR) AS bs_label,
       per.day = DATE '2025-06-30' AS is_today,
       rack.occupied, rack.vacant, rack.dirty, rack.ooo,
       (SELECT count(*) FROM o WHERE CAST(o.arrival_ts AS DATE) = per.day) AS arrivals,
       coalesce((SELECT rc_rooms FROM rcd WHERE rcd.day = per.day), 0) AS room_nights,
       CASE WHEN (27) = 0 THEN 0.0 ELSE CAST((((coalesce((SELECT rc_rooms FROM rcd WHERE rcd.day = per.day), 0)) * 1000) // (27) + CASE WHEN 2 * (((coalesce((SELECT rc_rooms FROM rcd WHERE rcd.day = per.day), 0)) * 1000) % (27)) > (27) OR (2 * (((coalesce((SELECT rc_rooms FROM rcd WHERE rcd.day = per.day), 0)) * 1000) % (27)) = (27) AND ((coalesce((SELECT rc_rooms FROM rcd WHERE rcd.day = per.day), 0)) * 1000) // (27) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS occupancy_pct,
       coalesce((SELECT rc_rooms FROM rcd WHERE rcd.day = per.day - INTERVAL 1 DAY), 0) AS prev_room_nights,
       CASE WHEN (27 * (date_diff('day', per.mtd_start, per.mtd_end) + 1)) = 0 THEN 0.0 ELSE CAST(((((SELECT coalesce(sum(rc_rooms), 0) FROM rcd WHERE rcd.day BETWEEN per.mtd_start AND per.mtd_end)) * 1000) // (27 * (date_diff('day', per.mtd_start, per.mtd_end) + 1)) + CASE WHEN 2 * ((((SELECT coalesce(sum(rc_rooms), 0) FROM rcd WHERE rcd.day BETWEEN per.mtd_start AND per.mtd_end)) * 1000) % (27 * (date_diff('day', per.mtd_start, per.mtd_end) + 1))) > (27 * (date_diff('day', per.mtd_start, per.mtd_end) + 1)) OR (2 * ((((SELECT coalesce(sum(rc_rooms), 0) FROM rcd WHERE rcd.day BETWEEN per.mtd_start AND per.mtd_end)) * 1000) % (27 * (date_diff('day', per.mtd_start, per.mtd_end) + 1))) = (27 * (date_diff('day', per.mtd_start, per.mtd_end) + 1)) AND (((SELECT coalesce(sum(rc_rooms), 0) FROM rcd WHERE rcd.day BETWEEN per.mtd_start AND per.mtd_end)) * 1000) // (27 * (date_diff('day', per.mtd_start, per.mtd_end) + 1)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS mtd_pct,
       CASE WHEN (27 * (date_diff('day', per.fy_start, per.fy_end) + 1)) = 0 THEN 0.0 ELSE CAST(((((SELECT coalesce(sum(rc_rooms), 0) FROM rcd WHERE rcd.day BETWEEN per.fy_start AND per.fy_end)) * 1000) // (27 * (date_diff('day', per.fy_start, per.fy_end) + 1)) + CASE WHEN 2 * ((((SELECT coalesce(sum(rc_rooms), 0) FROM rcd WHERE rcd.day BETWEEN per.fy_start AND per.fy_end)) * 1000) % (27 * (date_diff('day', per.fy_start, per.fy_end) + 1))) > (27 * (date_diff('day', per.fy_start, per.fy_end) + 1)) OR (2 * ((((SELECT coalesce(sum(rc_rooms), 0) FROM rcd WHERE rcd.day BETWEEN per.fy_start AND per.fy_end)) * 1000) % (27 * (date_diff('day', per.fy_start, per.fy_end) + 1))) = (27 * (date_diff('day', per.fy_start, per.fy_end) + 1)) AND (((SELECT coalesce(sum(rc_rooms), 0) FROM rcd WHERE rcd.day BETWEEN per.fy_start AND per.fy_end)) * 1000) // (27 * (date_diff('day', per.fy_start, per.fy_end) + 1)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS fy_pct,
       CAST(coalesce((SELECT arrivals FROM au WHERE au.day = per.day), 0) AS INTEGER) AS checkins,
       CAST(coalesce((SELECT pax FROM au WHERE au.day = per.day), 0) AS INTEGER) AS guests,
       CAST(coalesce((SELECT pax FROM au WHERE au.day = per.day - INTERVAL 1 DAY), 0) AS INTEGER) AS prev_guests,
       CAST(coalesce((SELECT rooms FROM au WHERE au.day = per.day - INTERVAL 1 DAY), 0) AS INTEGER) AS prev_rooms,
       (SELECT total FROM tot WHERE tot.day = per.day) AS revenue_today,
       (SELECT total FROM tot WHERE tot.day = per.day - INTERVAL 1 DAY) AS revenue_yesterday,
       CAST(round_even(coalesce((SELECT cash FROM cashd WHERE cashd.day = per.day), 0), 0) AS BIGINT) AS cash,
       CAST(round_even((SELECT coalesce(sum(cash), 0) FROM cashd WHERE cashd.day BETWEEN per.mtd_start AND per.mtd_end), 0) AS BIGINT) AS mtd_cash
FROM per LEFT JOIN cal c ON c.day = per.day, rack
ORDER BY per.day
