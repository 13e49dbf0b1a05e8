-- The statistics page for every day of the window.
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
  FROM stays), pdays AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
rack AS (SELECT count(CASE WHEN status = 0 THEN 1 END) AS occupied, count(CASE WHEN status = 1 THEN 1 END) AS vacant,
       count(CASE WHEN status = 2 THEN 1 END) AS dirty, count(CASE WHEN status IN (3, 6) THEN 1 END) AS ooo,
       count(CASE WHEN status = 4 THEN 1 END) AS inspect, count(CASE WHEN status = 5 THEN 1 END) AS departure,
       count(CASE WHEN status = 7 THEN 1 END) AS houseuse FROM rooms),
live AS (SELECT count(*) AS inhouse_rooms, coalesce(sum(coalesce(pax, 1)), 0) AS inhouse_pax, CASE WHEN (27) = 0 THEN 0.0 ELSE CAST((((count(*)) * 1000) // (27) + CASE WHEN 2 * (((count(*)) * 1000) % (27)) > (27) OR (2 * (((count(*)) * 1000) % (27)) = (27) AND ((count(*)) * 1000) // (27) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS inhouse_pct
         FROM rooms WHERE status = 0),
o AS (SELECT * FROM s WHERE status IS NOT NULL AND status <> 'X'),
ranked AS (SELECT *, CAST(audit_ts AS DATE) AS aday,
                  row_number() OVER (PARTITION BY CAST(audit_ts AS DATE) ORDER BY audit_ts, arrivals NULLS FIRST, pax NULLS FIRST, occupied NULLS FIRST) AS rn
           FROM night_audit),
au AS (SELECT aday AS day, pax, CASE WHEN occupied IS NOT NULL AND occupied <> 0 THEN occupied WHEN arrivals IS NOT NULL THEN arrivals ELSE 0 END AS rooms
       FROM ranked WHERE rn = 1),
agg AS (
  SELECT day,
    sum(CASE WHEN code = 'RC' THEN coalesce(room_charge, 0) * coalesce(fx_rate, 1) END) AS room,
    sum(CASE WHEN code = 'RC' THEN coalesce(plan_amount, 0) * coalesce(fx_rate, 1) END) AS plan,
    sum(CASE WHEN code = 'RES' THEN coalesce(total, 0) END) AS food,
    sum(CASE WHEN code = 'BAR' THEN coalesce(total, 0) END) AS beverage,
    sum(CASE WHEN code = 'SPA' THEN coalesce(total, 0) END) AS spa,
    sum(CASE WHEN code = 'LAU' THEN coalesce(total, 0) END) AS laundry,
    sum(CASE WHEN code = 'MBAR' THEN coalesce(total, 0) END) AS minibar,
    sum(CASE WHEN pay_mode = 1 THEN coalesce(total, 0) END) AS cash
  FROM lb GROUP BY day),
e AS (SELECT d.day, coalesce(room, 0) AS room, coalesce(plan, 0) AS plan, coalesce(food, 0) AS food, coalesce(beverage, 0) AS beverage, coalesce(spa, 0) AS spa, coalesce(laundry, 0) AS laundry, coalesce(minibar, 0) AS minibar, coalesce(cash, 0) AS cash
      FROM pdays d LEFT JOIN agg USING (day))
SELECT e.day, rack.*,
       (SELECT count(*) FROM o WHERE CAST(o.arrival_ts AS DATE) = e.day AND o.checked_in = false) AS expected_arrivals,
       (SELECT count(*) FROM o WHERE CAST(o.departure_ts AS DATE) = e.day) AS departures,
       live.inhouse_rooms, live.inhouse_pax, live.inhouse_pct,
       CAST(coalesce((SELECT rooms FROM au WHERE au.day = e.day - INTERVAL 1 DAY), 0) AS INTEGER) AS prev_rooms,
       CAST(coalesce((SELECT pax FROM au WHERE au.day = e.day - INTERVAL 1 DAY), 0) AS INTEGER) AS prev_guests,
       CAST(round_even(e.room, 0) AS BIGINT) AS room, CAST(round_even(e.plan, 0) AS BIGINT) AS plan, CAST(round_even(e.food, 0) AS BIGINT) AS food, CAST(round_even(e.beverage, 0) AS BIGINT) AS beverage, CAST(round_even(e.spa, 0) AS BIGINT) AS spa, CAST(round_even(e.laundry, 0) AS BIGINT) AS laundry, CAST(round_even(e.minibar, 0) AS BIGINT) AS minibar,
       CAST(round_even(e.room + e.plan + e.food + e.beverage + e.spa + e.laundry + e.minibar, 0) AS BIGINT) AS total,
       CAST(round_even(e.cash, 0) AS BIGINT) AS cash
FROM e, rack, live ORDER BY e.day
