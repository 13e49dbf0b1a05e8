-- Daily live room-charge rows and percent of capacity, with the previous day.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-06-30', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT day, count(*) AS rc_rows, count(room_no) AS rc_rooms FROM lb WHERE code = 'RC' GROUP BY day),
e AS (SELECT d.day, coalesce(rc_rows, 0) AS rc_rows, coalesce(rc_rooms, 0) AS rc_rooms FROM days d LEFT JOIN c USING (day)),
cap AS (SELECT (SELECT CASE WHEN count(*) = 0 THEN 27 ELSE count(*) END FROM rooms) AS capacity)
SELECT t.day, t.rc_rows, t.rc_rooms, cap.capacity,
       CASE WHEN (cap.capacity) = 0 THEN 0.0 ELSE CAST((((t.rc_rows) * 1000) // (cap.capacity) + CASE WHEN 2 * (((t.rc_rows) * 1000) % (cap.capacity)) > (cap.capacity) OR (2 * (((t.rc_rows) * 1000) % (cap.capacity)) = (cap.capacity) AND ((t.rc_rows) * 1000) // (cap.capacity) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS pct_rows,
       CASE WHEN (27) = 0 THEN 0.0 ELSE CAST((((t.rc_rooms) * 1000) // (27) + CASE WHEN 2 * (((t.rc_rooms) * 1000) % (27)) > (27) OR (2 * (((t.rc_rooms) * 1000) % (27)) = (27) AND ((t.rc_rooms) * 1000) // (27) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS pct_rooms,
       y.rc_rows AS prev_rc_rows, y.rc_rooms AS prev_rc_rooms
FROM e t JOIN e y ON y.day = t.day - INTERVAL 1 DAY, cap
ORDER BY t.day
