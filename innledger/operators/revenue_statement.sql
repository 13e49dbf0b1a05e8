-- Ten statement lines per day: today, yesterday and change; Total adds the seven rounded lines.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false),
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
p AS (
  SELECT t.*, coalesce(y.room, 0) AS y_room, coalesce(y.meal_plan, 0) AS y_meal_plan, coalesce(y.food, 0) AS y_food, coalesce(y.beverage, 0) AS y_beverage, coalesce(y.spa, 0) AS y_spa, coalesce(y.laundry, 0) AS y_laundry, coalesce(y.misc, 0) AS y_misc
  FROM e t LEFT JOIN e y ON y.day = t.day - INTERVAL 1 DAY
  WHERE t.day >= DATE '2023-07-01')
SELECT day, 1 AS line_no, 'Room Sales' AS label, round_even(room, 2) AS today, round_even(y_room, 2) AS yesterday, round_even((room) - (y_room), 2) AS change, false AS is_subtotal FROM p
UNION ALL SELECT day, 2 AS line_no, 'Meal Plan' AS label, round_even(meal_plan, 2) AS today, round_even(y_meal_plan, 2) AS yesterday, round_even((meal_plan) - (y_meal_plan), 2) AS change, false AS is_subtotal FROM p
UNION ALL SELECT day, 3 AS line_no, 'Room Revenue' AS label, round_even(room + meal_plan, 2) AS today, round_even(y_room + y_meal_plan, 2) AS yesterday, round_even((room + meal_plan) - (y_room + y_meal_plan), 2) AS change, true AS is_subtotal FROM p
UNION ALL SELECT day, 4 AS line_no, 'Food' AS label, round_even(food, 2) AS today, round_even(y_food, 2) AS yesterday, round_even((food) - (y_food), 2) AS change, false AS is_subtotal FROM p
UNION ALL SELECT day, 5 AS line_no, 'Beverage' AS label, round_even(beverage, 2) AS today, round_even(y_beverage, 2) AS yesterday, round_even((beverage) - (y_beverage), 2) AS change, false AS is_subtotal FROM p
UNION ALL SELECT day, 6 AS line_no, 'Restaurant Sales' AS label, round_even(food + beverage, 2) AS today, round_even(y_food + y_beverage, 2) AS yesterday, round_even((food + beverage) - (y_food + y_beverage), 2) AS change, true AS is_subtotal FROM p
UNION ALL SELECT day, 7 AS line_no, 'SPA / Transport' AS label, round_even(spa, 2) AS today, round_even(y_spa, 2) AS yesterday, round_even((spa) - (y_spa), 2) AS change, false AS is_subtotal FROM p
UNION ALL SELECT day, 8 AS line_no, 'Laundry' AS label, round_even(laundry, 2) AS today, round_even(y_laundry, 2) AS yesterday, round_even((laundry) - (y_laundry), 2) AS change, false AS is_subtotal FROM p
UNION ALL SELECT day, 9 AS line_no, 'Miscellaneous' AS label, round_even(misc, 2) AS today, round_even(y_misc, 2) AS yesterday, round_even((misc) - (y_misc), 2) AS change, false AS is_subtotal FROM p
UNION ALL SELECT day, 10, 'Total', round_even(room, 2) + round_even(meal_plan, 2) + round_even(food, 2) + round_even(beverage, 2) + round_even(spa, 2) + round_even(laundry, 2) + round_even(misc, 2), round_even(y_room, 2) + round_even(y_meal_plan, 2) + round_even(y_food, 2) + round_even(y_beverage, 2) + round_even(y_spa, 2) + round_even(y_laundry, 2) + round_even(y_misc, 2), (round_even(room, 2) + round_even(meal_plan, 2) + round_even(food, 2) + round_even(beverage, 2) + round_even(spa, 2) + round_even(laundry, 2) + round_even(misc, 2)) - (round_even(y_room, 2) + round_even(y_meal_plan, 2) + round_even(y_food, 2) + round_even(y_beverage, 2) + round_even(y_spa, 2) + round_even(y_laundry, 2) + round_even(y_misc, 2)), false FROM p
ORDER BY day, line_no
