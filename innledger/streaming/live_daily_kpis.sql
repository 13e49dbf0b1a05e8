-- The final daily KPI table: the batch figures of every posting day with a live row.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false)
SELECT day,
  round_even(coalesce(sum(CASE WHEN code = 'RC' THEN coalesce(room_charge, 0) * CASE WHEN (currency IS NOT NULL AND currency <> 'NRS') THEN coalesce(fx_rate, 1) ELSE 1 END END), 0), 2) AS room,
  round_even(coalesce(sum(CASE WHEN code = 'RC' THEN coalesce(plan_amount, 0) * CASE WHEN (currency IS NOT NULL AND currency <> 'NRS') THEN coalesce(fx_rate, 1) ELSE 1 END END), 0), 2) AS meal_plan,
  round_even(coalesce(sum(CASE WHEN code = 'RES' THEN coalesce(total, 0) END), 0), 2) AS food,
  round_even(coalesce(sum(CASE WHEN code = 'BAR' THEN coalesce(total, 0) END), 0), 2) AS beverage,
  round_even(coalesce(sum(CASE WHEN code = 'SPA' THEN coalesce(total, 0) END), 0), 2) AS spa,
  round_even(coalesce(sum(CASE WHEN code = 'LAU' THEN coalesce(total, 0) END), 0), 2) AS laundry,
  round_even(coalesce(sum(CASE WHEN code = 'MIS' THEN coalesce(total, 0) END), 0), 2) AS misc,
  count(CASE WHEN code = 'RC' AND room_no IS NOT NULL THEN 1 END) AS room_nights,
  coalesce(sum(CASE WHEN pay_mode = 1 THEN coalesce(total, 0) END), 0) AS cash
FROM lb GROUP BY day ORDER BY day
