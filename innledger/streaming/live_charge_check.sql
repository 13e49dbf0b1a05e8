-- Rooms and nights with live charges from only one of the two tables.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), c AS (
  SELECT upper(trim(room_no, (SELECT s FROM ws))) AS room_no, bill_ts, 'posting' AS source FROM bills WHERE is_void IS NOT TRUE AND upper(trim(code, (SELECT s FROM ws))) = 'RC'
  UNION ALL SELECT upper(trim(room_no, (SELECT s FROM ws))), bill_ts, 'night' FROM bill_nights WHERE is_void IS NOT TRUE)
SELECT room_no, CAST(bill_ts - INTERVAL 1 MICROSECOND AS DATE) AS night, min(source) AS source, count(*) AS charges
FROM c WHERE room_no <> '' GROUP BY 1, 2 HAVING min(source) = max(source)
