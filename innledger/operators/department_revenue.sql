-- Seven daily department measures (dashboard policy), rounded half-even.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false), days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)), agg AS (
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
  FROM days d LEFT JOIN agg USING (day))
SELECT day, round_even(room, 2) AS room, round_even(meal_plan, 2) AS meal_plan, round_even(food, 2) AS food, round_even(beverage, 2) AS beverage, round_even(spa, 2) AS spa, round_even(laundry, 2) AS laundry, round_even(misc, 2) AS misc
FROM e ORDER BY day
