-- Each room with its status and each guest due to leave on or after the reporting day.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), r AS (
  SELECT room_id, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, status, trim(type_ref, (SELECT s FROM ws)) AS type_ref, trim(occupancy_type, (SELECT s FROM ws)) AS occupancy_type,
         arrival_ts, departure_ts, pax, rate, floor
  FROM rooms), g AS (
  SELECT guest_id, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, trim(name, (SELECT s FROM ws)) AS name, trim(first_name, (SELECT s FROM ws)) AS first_name,
         trim(nationality, (SELECT s FROM ws)) AS nationality, trim(country, (SELECT s FROM ws)) AS country, arrival_ts, departure_ts, pax,
         trim(passport_no, (SELECT s FROM ws)) AS passport_no, is_gone, balance, reservation_id, master_bill_id
  FROM guests), grid AS (
  SELECT r.room_no, g.guest_id, coalesce(r.status, 1) AS status,
         CASE coalesce(r.status, 1) WHEN 0 THEN 'Occupied' WHEN 1 THEN 'Vacant' WHEN 2 THEN 'Dirty' WHEN 3 THEN 'Out of Order'
           WHEN 4 THEN 'Inspect' WHEN 5 THEN 'Departure' WHEN 6 THEN 'Out of Service' WHEN 7 THEN 'House Use' ELSE 'Unknown' END AS status_label,
         CASE coalesce(r.status, 1) WHEN 0 THEN 'occupied' WHEN 1 THEN 'vacant' WHEN 2 THEN 'dirty' WHEN 3 THEN 'ooo'
           WHEN 4 THEN 'inspect' WHEN 5 THEN 'departure' WHEN 6 THEN 'ooo' WHEN 7 THEN 'houseuse' ELSE 'vacant' END AS status_group,
         coalesce(g.name, '') AS guest_name,
         CASE WHEN g.guest_id IS NULL THEN '' ELSE strftime(CAST(g.departure_ts AS DATE), '%b %d') END AS checkout
  FROM r LEFT JOIN g ON g.room_no = r.room_no AND CAST(g.departure_ts AS DATE) >= DATE '2025-06-30')
SELECT * FROM grid ORDER BY room_no, guest_id
