-- Rows read, repeats, rows set aside and kept, and home total per posting month.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge, plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount, credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no, trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights, arrival_ts, departure_ts FROM bills),
once AS (SELECT DISTINCT *, coalesce(currency <> 'NRS', false) AS is_abroad FROM b),
judged AS (SELECT *, total IS NOT NULL AND (NOT is_abroad OR coalesce(fx_rate, 0) <> 0) AS good FROM once),
n AS (SELECT CAST(date_trunc('month', bill_ts) AS DATE) AS month, count(*) AS n FROM b GROUP BY 1)
SELECT month, n.n AS rows_read, n.n - count(*) AS repeats, count(*) FILTER (NOT good) AS set_aside, count(*) FILTER (good) AS kept,
       round_even(coalesce(sum(total * CASE WHEN is_abroad THEN fx_rate ELSE 1 END) FILTER (good AND is_void IS NOT TRUE), 0), 2) AS home_total
FROM judged JOIN n ON n.month = date_trunc('month', bill_ts) GROUP BY month, n.n
