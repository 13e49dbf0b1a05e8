-- Live restaurant and bar postings in the range (both outlets).
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false)
SELECT bill_ts, CASE WHEN bill_no = '' THEN NULL ELSE bill_no END AS bill_no, CASE WHEN code = 'RES' THEN 'Restaurant' ELSE 'Bar' END AS outlet, room_no,
       coalesce(CASE WHEN customer_name <> '' THEN customer_name END, CASE WHEN guest_name <> '' THEN guest_name END, '') AS name,
       round_even(coalesce(total, 0) * coalesce(fx_rate, 1), 2) AS amount,
       coalesce(vat, 0) AS vat, coalesce(discount, 0) AS discount, coalesce(comp_amount, 0) AS comp_amount,
       coalesce(cash_amount, 0) AS cash_amount, coalesce(credit_amount, 0) AS credit_amount,
       coalesce(food_amount, 0) AS food_amount, coalesce(beverage_amount, 0) AS beverage_amount,
       CASE WHEN pay_mode IS NULL OR pay_mode = 0 THEN 'Room/Charge' WHEN pay_mode IN (1, 2) THEN 'Cash'
            WHEN pay_mode = 3 THEN 'Complimentary' ELSE 'Mode' || CAST(pay_mode AS VARCHAR) END AS pay_label
FROM lb WHERE code IN ('RES', 'BAR') AND day BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
