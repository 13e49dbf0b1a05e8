-- Per master bill: folio lines, unsettled charges (each night once), credits and open balance.
WITH f AS (
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false), bn AS (
  SELECT master_bill_id, guest_id, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, bill_ts, upper(trim(plan, (SELECT s FROM ws))) AS plan, upper(trim(room_type, (SELECT s FROM ws))) AS room_type,
         total, room_charge, vat, fx_rate, is_void
  FROM bill_nights),
mb AS (SELECT master_bill_id, upper(trim(split_part(room_list, ',', 1), (SELECT s FROM ws))) AS first_room,
              CAST(arrival_ts AS DATE) AS arr, CAST(departure_ts AS DATE) AS dep FROM master_bills),
lines AS (
  SELECT mb.master_bill_id, 'posting' AS source, lb.day, lb.bill_ts, lb.bill_no, lb.room_no, lb.code, lb.code AS description,
         round_even(coalesce(lb.total, 0) * coalesce(lb.fx_rate, 1), 2) AS amount,
         CASE WHEN lb.pay_mode IS NULL OR lb.pay_mode = 0 THEN '0' ELSE CAST(lb.pay_mode AS VARCHAR) END AS pay_mode,
         lb.receipt_no, 0 AS src
  FROM mb JOIN lb ON lb.room_no = mb.first_room AND mb.first_room <> '' AND lb.day BETWEEN mb.arr AND mb.dep + INTERVAL 1 DAY
  UNION ALL
  SELECT mb.master_bill_id, 'night', CAST(bn.bill_ts AS DATE), bn.bill_ts, NULL, bn.room_no, 'RC', 'Room Charge',
         round_even(coalesce(bn.total, 0) * coalesce(bn.fx_rate, 1), 2), '0', NULL, 1
  FROM mb JOIN bn ON bn.master_bill_id = mb.master_bill_id AND (bn.is_void IS NULL OR bn.is_void = false))
SELECT master_bill_id,
       CAST(row_number() OVER (PARTITION BY master_bill_id ORDER BY day, src, bill_ts, bill_no NULLS FIRST, room_no NULLS FIRST,
                                                              code NULLS FIRST, amount, receipt_no NULLS FIRST) AS INTEGER) AS line_no,
       source, day, strftime(bill_ts, '%H:%M') AS time, room_no, code, description, amount, pay_mode, receipt_no
FROM lines 
)
SELECT master_bill_id, count(*) AS lines,
       coalesce(sum(amount) FILTER (WHERE charge), 0) AS charges,
       coalesce(sum(amount) FILTER (WHERE credit), 0) AS credits,
       coalesce(sum(amount) FILTER (WHERE charge), 0) - coalesce(sum(amount) FILTER (WHERE credit), 0) AS balance
FROM (
  SELECT *, coalesce(code IN ('ACR', 'PMT', 'RCT', 'MB', 'CR', 'ADV', 'CADV'), false) AS credit,
         NOT credit AND pay_mode NOT IN ('1', '2', '3') AND NOT (source = 'night' AND EXISTS (
           SELECT 1 FROM f AS p
           WHERE p.master_bill_id = f.master_bill_id AND p.source = 'posting' AND p.code = 'RC'
             AND p.room_no IS NOT DISTINCT FROM f.room_no
             AND CAST(p.day + CAST(p.time AS TIME) - INTERVAL 12 HOUR AS DATE)
               = CAST(f.day + CAST(f.time AS TIME) - INTERVAL 12 HOUR AS DATE))) AS charge
  FROM f)
GROUP BY master_bill_id ORDER BY master_bill_id
