-- Night-audit check-ins and guests per day, and the previous day's guests and rooms.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-06-30', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
ranked AS (
  SELECT *, CAST(audit_ts AS DATE) AS day,
         row_number() OVER (PARTITION BY CAST(audit_ts AS DATE) ORDER BY audit_ts, arrivals NULLS FIRST, pax NULLS FIRST, occupied NULLS FIRST) AS rn
  FROM night_audit),
f AS (SELECT * FROM ranked WHERE rn = 1),
e AS (
  SELECT d.day, coalesce(f.arrivals, 0) AS checkins, coalesce(f.pax, 0) AS guests,
         CASE WHEN f.occupied IS NOT NULL AND f.occupied <> 0 THEN f.occupied WHEN f.arrivals IS NOT NULL THEN f.arrivals ELSE 0 END AS rooms
  FROM days d LEFT JOIN f USING (day))
SELECT t.day, CAST(t.checkins AS INTEGER) AS checkins, CAST(t.guests AS INTEGER) AS guests,
       CAST(y.guests AS INTEGER) AS prev_guests, CAST(y.rooms AS INTEGER) AS prev_rooms
FROM e t JOIN e y ON y.day = t.day - INTERVAL 1 DAY
ORDER BY t.day
