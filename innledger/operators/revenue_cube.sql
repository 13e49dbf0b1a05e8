-- Revenue of all days with every subtotal by month, code, currency and pay mode.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT CAST(date_trunc('month', bill_ts) AS DATE) AS month, coalesce(nullif(upper(trim(code, (SELECT s FROM ws))), ''), 'MIS') AS code, upper(trim(currency, (SELECT s FROM ws))) AS currency, pay_mode,
         coalesce(room_charge, 0) + coalesce(plan_amount, 0) AS room, coalesce(total, 0) AS total, coalesce(fx_rate, 1) AS rate
  FROM bills WHERE is_void IS NOT TRUE)
SELECT month, code, currency, pay_mode, grouping(month) = 1 AS all_months, grouping(code) = 1 AS all_codes, grouping(currency) = 1 AS all_currencies,
       grouping(pay_mode) = 1 AS all_modes, count(*) AS rows,
       sum(CASE WHEN code = 'RC' THEN room * CASE WHEN currency <> 'NRS' THEN rate ELSE 1 END ELSE total END) AS amount
FROM b WHERE code NOT IN ('ACR', 'PMT', 'RCT', 'MB', 'CR', 'ADV', 'CADV') GROUP BY CUBE (month, code, currency, pay_mode)
