-- Foreign postings without a rate, with the last earlier rate of their currency.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(currency, (SELECT s FROM ws))) AS currency, total, fx_rate FROM bills),
rates AS (SELECT currency, bill_ts AS rate_ts, max(fx_rate) AS rate FROM b WHERE fx_rate <> 0 GROUP BY ALL)
SELECT bill_no, bill_ts, b.currency, total, rate, rate_ts, round_even(total * rate, 2) AS home_total
FROM b ASOF LEFT JOIN rates AS r ON b.currency = r.currency AND b.bill_ts > r.rate_ts
WHERE b.currency <> 'NRS' AND coalesce(fx_rate, 0) = 0
