-- Registered guests per arrival month and nationality, with guest nights.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), g AS (
  SELECT guest_id, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, trim(name, (SELECT s FROM ws)) AS name, trim(first_name, (SELECT s FROM ws)) AS first_name,
         trim(nationality, (SELECT s FROM ws)) AS nationality, trim(country, (SELECT s FROM ws)) AS country, arrival_ts, departure_ts, pax,
         trim(passport_no, (SELECT s FROM ws)) AS passport_no, is_gone, balance, reservation_id, master_bill_id
  FROM guests)
SELECT strftime(CAST(arrival_ts AS DATE), '%Y-%m') AS month,
       coalesce(CASE WHEN nationality <> '' THEN nationality END, CASE WHEN country <> '' THEN country END, '') AS nationality,
       count(*) AS guests,
       sum(greatest(coalesce(date_diff('day', CAST(arrival_ts AS DATE), CAST(departure_ts AS DATE)), 0), 0)) AS guest_nights
FROM g WHERE CAST(arrival_ts AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
GROUP BY ALL ORDER BY month, nationality
