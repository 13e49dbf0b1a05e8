-- Per BS month of the window: room nights, occupancy, department revenue and cash.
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
        FROM months, range(0, 32) t(k) WHERE k < days), days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)), agg AS (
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
x AS (
  SELECT e.*, (SELECT count(*) FROM lb WHERE lb.day = e.day AND code = 'RC' AND room_no IS NOT NULL) AS rc_rooms,
         (SELECT coalesce(sum(coalesce(total, 0)), 0) FROM lb WHERE lb.day = e.day AND pay_mode = 1) AS cash
  FROM e),
m AS (
  SELECT c.bs_year, c.bs_month, CAST(count(*) AS INTEGER) AS days, sum(rc_rooms) AS room_nights, 27 * count(*) AS available,
         round_even(sum(room), 2) AS room, round_even(sum(meal_plan), 2) AS meal_plan, round_even(sum(food), 2) AS food, round_even(sum(beverage), 2) AS beverage, round_even(sum(spa), 2) AS spa, round_even(sum(laundry), 2) AS laundry, round_even(sum(misc), 2) AS misc, sum(cash) AS cash
  FROM x JOIN cal c ON c.day = x.day GROUP BY c.bs_year, c.bs_month)
SELECT bs_year, bs_month, ['Baisakh', 'Jestha', 'Ashadh', 'Shrawan', 'Bhadra', 'Ashwin', 'Kartik', 'Mangsir', 'Poush', 'Magh', 'Falgun', 'Chaitra'][bs_month] AS bs_month_name, days, room_nights, available,
       CASE WHEN (available) = 0 THEN 0.0 ELSE CAST((((room_nights) * 1000) // (available) + CASE WHEN 2 * (((room_nights) * 1000) % (available)) > (available) OR (2 * (((room_nights) * 1000) % (available)) = (available) AND ((room_nights) * 1000) // (available) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS pct, room, meal_plan, food, beverage, spa, laundry, misc, cash
FROM m ORDER BY bs_year, bs_month
