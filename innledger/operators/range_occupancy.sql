-- Room nights, available nights and percent for each day's month-to-date and last-30-day periods.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false), days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
p AS (
  SELECT day, 'mtd' AS period, CAST(date_trunc('month', day) AS DATE) AS s, day AS e FROM days
  UNION ALL SELECT day, 'last30', CAST(day - INTERVAL 29 DAY AS DATE), day FROM days),
c AS (SELECT day, count(*) AS n FROM lb WHERE code = 'RC' GROUP BY day),
cap AS (SELECT (SELECT CASE WHEN count(*) = 0 THEN 27 ELSE count(*) END FROM rooms) AS capacity),
x AS (
  SELECT p.day, p.period, (SELECT coalesce(sum(n), 0) FROM c WHERE c.day BETWEEN p.s AND p.e) AS occupied_rn,
         cap.capacity * (date_diff('day', p.s, p.e) + 1) AS total_rn
  FROM p, cap)
SELECT day, period, occupied_rn, total_rn, CASE WHEN (total_rn) = 0 THEN 0.0 ELSE CAST((((occupied_rn) * 1000) // (total_rn) + CASE WHEN 2 * (((occupied_rn) * 1000) % (total_rn)) > (total_rn) OR (2 * (((occupied_rn) * 1000) % (total_rn)) = (total_rn) AND ((occupied_rn) * 1000) // (total_rn) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS pct, 0 AS missing_days
FROM x ORDER BY day, period
