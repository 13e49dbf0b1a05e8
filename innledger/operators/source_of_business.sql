-- Uncancelled stays per arrival month and booking source.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), s AS (
  SELECT stay_id, reservation_id, room_id, upper(trim(room_type, (SELECT s FROM ws))) AS room_type, arrival_ts, departure_ts, pax,
         upper(trim(plan, (SELECT s FROM ws))) AS plan, rate, upper(trim(status, (SELECT s FROM ws))) AS status, checked_in
  FROM stays), rv AS (
  SELECT reservation_id, trim(name, (SELECT s FROM ws)) AS name, trim(source, (SELECT s FROM ws)) AS source, trim(agent, (SELECT s FROM ws)) AS agent, upper(trim(plan, (SELECT s FROM ws))) AS plan,
         trim(market, (SELECT s FROM ws)) AS market, trim(email, (SELECT s FROM ws)) AS email, trim(country, (SELECT s FROM ws)) AS country
  FROM reservations)
SELECT strftime(CAST(s.arrival_ts AS DATE), '%Y-%m') AS month, coalesce(rv.source, '') AS source, count(*) AS stays,
       sum(greatest(coalesce(date_diff('day', CAST(s.arrival_ts AS DATE), CAST(s.departure_ts AS DATE)), 0), 0)) AS nights,
       sum(coalesce(s.pax, 1)) AS pax
FROM s JOIN rv ON rv.reservation_id = s.reservation_id
WHERE s.status IS NOT NULL AND s.status <> 'X' AND CAST(s.arrival_ts AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
GROUP BY ALL ORDER BY month, source
