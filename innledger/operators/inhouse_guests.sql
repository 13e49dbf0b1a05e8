-- Guests in house in occupied rooms, with booking and balance details.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), r AS (
  SELECT room_id, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, status, trim(type_ref, (SELECT s FROM ws)) AS type_ref, trim(occupancy_type, (SELECT s FROM ws)) AS occupancy_type,
         arrival_ts, departure_ts, pax, rate, floor
  FROM rooms), g AS (
  SELECT guest_id, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, trim(name, (SELECT s FROM ws)) AS name, trim(first_name, (SELECT s FROM ws)) AS first_name,
         trim(nationality, (SELECT s FROM ws)) AS nationality, trim(country, (SELECT s FROM ws)) AS country, arrival_ts, departure_ts, pax,
         trim(passport_no, (SELECT s FROM ws)) AS passport_no, is_gone, balance, reservation_id, master_bill_id
  FROM guests), rv AS (
  SELECT reservation_id, trim(name, (SELECT s FROM ws)) AS name, trim(source, (SELECT s FROM ws)) AS source, trim(agent, (SELECT s FROM ws)) AS agent, upper(trim(plan, (SELECT s FROM ws))) AS plan,
         trim(market, (SELECT s FROM ws)) AS market, trim(email, (SELECT s FROM ws)) AS email, trim(country, (SELECT s FROM ws)) AS country
  FROM reservations)
SELECT g.guest_id, g.room_no, coalesce(g.name, '') AS name, CAST(g.arrival_ts AS DATE) AS arrival_date,
       CAST(g.departure_ts AS DATE) AS departure_date, CASE WHEN g.pax IS NULL OR g.pax = 0 THEN 1 ELSE g.pax END AS pax,
       coalesce(g.passport_no, '') AS passport_no,
       coalesce(CASE WHEN g.nationality <> '' THEN g.nationality END, CASE WHEN g.country <> '' THEN g.country END, '') AS nationality,
       coalesce(g.balance, 0) AS balance, coalesce(rv.source, '') AS source, coalesce(rv.plan, '') AS plan, coalesce(rv.agent, '') AS agent
FROM g LEFT JOIN rv ON rv.reservation_id = g.reservation_id
WHERE g.is_gone = false AND g.room_no IS NOT NULL AND g.room_no <> ''
  AND EXISTS (SELECT 1 FROM r WHERE r.status = 0 AND r.room_no = g.room_no)
