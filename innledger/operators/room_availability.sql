-- Rooms, booked stays and rooms left per coming night and room type code.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), live AS (
  SELECT * REPLACE (upper(trim(room_type, (SELECT s FROM ws))) AS room_type), CAST(arrival_ts AS DATE) AS first, CAST(departure_ts AS DATE) AS gone
  FROM stays WHERE upper(trim(status, (SELECT s FROM ws))) <> 'X'),
taken AS (
  SELECT *, CAST(unnest(generate_series(first, gone - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM live WHERE first < gone), types AS (SELECT seq, coalesce(upper(trim(code, (SELECT s FROM ws))), '') AS code FROM room_types),
offered AS (
  SELECT coalesce(t.code, '') AS code, count(DISTINCT room_id) AS n
  FROM rooms r LEFT JOIN types t ON t.seq = TRY_CAST(upper(trim(type_ref, (SELECT s FROM ws))) AS INTEGER)
  WHERE r.status IS NULL OR r.status NOT IN (3, 6) GROUP BY 1),
codes AS (SELECT code FROM types UNION SELECT coalesce(room_type, '') FROM live UNION SELECT ''),
nights AS (SELECT CAST(unnest(generate_series(DATE '2025-06-30', (SELECT max(night) FROM taken), INTERVAL 1 DAY)) AS DATE) AS night)
SELECT night, code AS room_type, coalesce(o.n, 0) AS rooms,
       (SELECT count(*) FROM taken t WHERE t.night = d.night AND coalesce(t.room_type, '') = c.code) AS booked,
       coalesce(o.n, 0) - (SELECT count(*) FROM taken t WHERE t.night = d.night AND coalesce(t.room_type, '') = c.code) AS free
FROM nights d CROSS JOIN codes c LEFT JOIN offered o USING (code)
