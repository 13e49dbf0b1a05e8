-- Nights of checked-in stays without a live room posting or nightly charge.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), live AS (
  SELECT * REPLACE (upper(trim(room_type, (SELECT s FROM ws))) AS room_type), CAST(arrival_ts AS DATE) AS first, CAST(departure_ts AS DATE) AS gone
  FROM stays WHERE upper(trim(status, (SELECT s FROM ws))) <> 'X'),
taken AS (
  SELECT *, CAST(unnest(generate_series(first, gone - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM live WHERE first < gone), charges AS (
  SELECT upper(trim(room_no, (SELECT s FROM ws))) AS room_no, bill_ts FROM bills WHERE upper(trim(code, (SELECT s FROM ws))) = 'RC' AND is_void IS NOT TRUE
  UNION ALL SELECT upper(trim(room_no, (SELECT s FROM ws))), bill_ts FROM bill_nights WHERE is_void IS NOT TRUE),
charged AS (
  SELECT room_no, CAST(bill_ts AS DATE) - CASE WHEN CAST(bill_ts AS TIME) = TIME '00:00:00' THEN 1 ELSE 0 END AS night FROM charges)
SELECT upper(trim(r.room_no, (SELECT s FROM ws))) AS room_no, t.night, count(*) AS stays, coalesce(sum(t.rate), 0) AS rate
FROM taken t JOIN rooms r USING (room_id)
WHERE t.checked_in AND t.night BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
  AND NOT EXISTS (SELECT 1 FROM charged c WHERE c.room_no = upper(trim(r.room_no, (SELECT s FROM ws))) AND c.night = t.night)
GROUP BY 1, 2
