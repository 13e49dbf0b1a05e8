-- Rooms per housekeeping status group.
SELECT count(CASE WHEN status = 0 THEN 1 END) AS occupied, count(CASE WHEN status = 1 THEN 1 END) AS vacant,
       count(CASE WHEN status = 2 THEN 1 END) AS dirty, count(CASE WHEN status IN (3, 6) THEN 1 END) AS ooo,
       count(CASE WHEN status = 4 THEN 1 END) AS inspect, count(CASE WHEN status = 5 THEN 1 END) AS departure,
       count(CASE WHEN status = 7 THEN 1 END) AS houseuse
FROM rooms
