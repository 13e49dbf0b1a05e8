-- Orders of a room, a new sitting after a break of more than 90 minutes.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), o AS (
  SELECT upper(trim(room_no, (SELECT s FROM ws))) AS room_no, bill_ts, coalesce(total, 0) * coalesce(fx_rate, 1) AS amount
  FROM bills WHERE is_void IS NOT TRUE AND upper(trim(code, (SELECT s FROM ws))) IN ('RES', 'BAR', 'COF') AND upper(trim(room_no, (SELECT s FROM ws))) NOT IN ('', '999')),
b AS (SELECT *, bill_ts - lag(bill_ts) OVER (PARTITION BY room_no ORDER BY bill_ts) <= INTERVAL 90 MINUTE AS goes_on FROM o),
n AS (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY room_no ORDER BY bill_ts ROWS UNBOUNDED PRECEDING) AS number FROM b)
SELECT room_no, min(bill_ts) AS started, max(bill_ts) AS ended, count(*) AS orders, round_even(sum(amount), 2) AS amount FROM n GROUP BY room_no, number
