-- Rooms and nights that two or more uncancelled stays take.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), live AS (
  SELECT * REPLACE (upper(trim(room_type, (SELECT s FROM ws))) AS room_type), CAST(arrival_ts AS DATE) AS first, CAST(departure_ts AS DATE) AS gone
  FROM stays WHERE upper(trim(status, (SELECT s FROM ws))) <> 'X'),
taken AS (
  SELECT *, CAST(unnest(generate_series(first, gone - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM live WHERE first < gone)
SELECT room_id, night, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, count(*) AS stays, list(stay_id ORDER BY stay_id) AS stay_ids
FROM taken JOIN rooms USING (room_id) GROUP BY ALL HAVING count(*) > 1
