-- Rooms occupied now, their guests and percent of the site's rooms.
SELECT count(*) AS rooms, coalesce(sum(coalesce(pax, 1)), 0) AS pax, CASE WHEN (27) = 0 THEN 0.0 ELSE CAST((((count(*)) * 1000) // (27) + CASE WHEN 2 * (((count(*)) * 1000) % (27)) > (27) OR (2 * (((count(*)) * 1000) % (27)) = (27) AND ((count(*)) * 1000) // (27) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS pct
FROM rooms WHERE status = 0
