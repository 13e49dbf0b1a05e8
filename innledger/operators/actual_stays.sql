-- Runs of charged nights per room and arrival day: a night begins a run when the night before wasn't charged.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), n AS (
  SELECT upper(trim(room_no, (SELECT s FROM ws))) AS room_no, CAST(arrival_ts AS DATE) AS arrival_date,
         CAST(bill_ts AS DATE) - CASE WHEN CAST(bill_ts AS TIME) = TIME '00:00:00' THEN 1 ELSE 0 END AS night, CAST(departure_ts AS DATE) AS booked
  FROM bills WHERE is_void IS NOT TRUE AND upper(trim(code, (SELECT s FROM ws))) = 'RC' AND upper(trim(room_no, (SELECT s FROM ws))) NOT IN ('', '999')),
starts AS (
  SELECT DISTINCT room_no, arrival_date, night AS first_night FROM n AS a
  WHERE NOT EXISTS (SELECT 1 FROM n AS b WHERE b.room_no = a.room_no AND b.arrival_date IS NOT DISTINCT FROM a.arrival_date AND b.night = a.night - 1)),
runs AS (
  SELECT n.*, (SELECT max(first_night) FROM starts AS s WHERE s.room_no = n.room_no AND s.arrival_date IS NOT DISTINCT FROM n.arrival_date AND s.first_night <= n.night) AS first_night
  FROM n)
SELECT room_no, arrival_date, first_night, count(DISTINCT night) AS nights, max(night) + 1 AS left_on, max(booked) AS booked_departure,
       max(night) + 1 - max(booked) AS days_over
FROM runs GROUP BY ALL
