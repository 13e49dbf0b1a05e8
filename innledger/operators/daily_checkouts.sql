-- Distinct rooms with an uncancelled stay departing each day.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), s AS (
  SELECT stay_id, reservation_id, room_id, upper(trim(room_type, (SELECT s FROM ws))) AS room_type, arrival_ts, departure_ts, pax,
         upper(trim(plan, (SELECT s FROM ws))) AS plan, rate, upper(trim(status, (SELECT s FROM ws))) AS status, checked_in
  FROM stays), days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d))
SELECT d.day, count(DISTINCT s.room_id) AS checkouts
FROM days d LEFT JOIN s ON CAST(s.departure_ts AS DATE) = d.day AND s.status IS NOT NULL AND s.status <> 'X'
GROUP BY d.day ORDER BY d.day
