-- Fiscal-year-to-date profit and loss (the property keeps no payroll table).
WITH RECURSIVE ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), a AS (
  SELECT upper(trim(code, (SELECT s FROM ws))) AS code, trim(name, (SELECT s FROM ws)) AS name, upper(trim(parent_code, (SELECT s FROM ws))) AS parent_code, upper(trim(type, (SELECT s FROM ws))) AS type, level,
         opening_balance, upper(trim(opening_side, (SELECT s FROM ws))) AS opening_side
  FROM accounts), gl AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, upper(trim(account_code, (SELECT s FROM ws))) AS account_code, upper(trim(side, (SELECT s FROM ws))) AS side, amount FROM gl_lines), st AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, txn_ts, trim(ref, (SELECT s FROM ws)) AS ref, amount FROM store_transactions), jv AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, entry_ts FROM journal_vouchers), act AS (
  SELECT a.code, a.name, coalesce(a.parent_code, '') AS parent_code, a.type, coalesce(a.level, 0) AS level,
         round_even(coalesce(sum(CASE WHEN gl.side = 'DR' THEN coalesce(gl.amount, 0) END), 0), 2) AS debits,
         round_even(coalesce(sum(CASE WHEN gl.side = 'CR' THEN coalesce(gl.amount, 0) END), 0), 2) AS credits,
         round_even(CASE WHEN a.type = 'I'
              THEN coalesce(sum(CASE WHEN gl.side = 'CR' THEN coalesce(gl.amount, 0) END), 0) - coalesce(sum(CASE WHEN gl.side = 'DR' THEN coalesce(gl.amount, 0) END), 0)
              ELSE coalesce(sum(CASE WHEN gl.side = 'DR' THEN coalesce(gl.amount, 0) END), 0) - coalesce(sum(CASE WHEN gl.side = 'CR' THEN coalesce(gl.amount, 0) END), 0) END, 2) AS net
  FROM gl JOIN a ON a.code = gl.account_code
  WHERE a.type IN ('I', 'E') AND (EXISTS (SELECT 1 FROM st WHERE st.voucher_no = gl.voucher_no AND CAST(st.txn_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30')
   OR EXISTS (SELECT 1 FROM jv WHERE jv.voucher_no = gl.voucher_no AND CAST(jv.entry_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30'))
  GROUP BY a.code, a.name, a.parent_code, a.type, a.level), pm AS (SELECT code, coalesce(parent_code, '') AS parent FROM a WHERE type = 'E'),
walk AS (
  SELECT code AS start, code AS cur, 0 AS steps, CAST(NULL AS VARCHAR) AS category FROM pm
  UNION ALL
  SELECT w.start, coalesce(p.parent, ''), w.steps + 1,
         CASE WHEN coalesce(p.parent, '') = '' THEN 'OTHER' WHEN p.parent = '300015' THEN 'INDIRECT'
              WHEN p.parent = '300016' THEN 'DIRECT' END
  FROM walk w LEFT JOIN pm p ON p.code = w.cur
  WHERE w.category IS NULL AND w.steps < 10),
cls AS (SELECT start AS code, coalesce(max(category), 'OTHER') AS category FROM walk GROUP BY start), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false), x AS (
  SELECT CASE WHEN code IS NULL OR code = '' THEN 'MIS' ELSE code END AS code, room_charge, plan_amount, total, currency, fx_rate
  FROM lb WHERE day BETWEEN DATE '2024-07-17' AND DATE '2025-06-30'),
y AS (SELECT * FROM x WHERE code NOT IN ('ACR', 'PMT', 'RCT', 'MB', 'CR', 'ADV', 'CADV')),
rbc AS (
  SELECT code,
    round_even(coalesce(sum(CASE WHEN code = 'RC' THEN coalesce(room_charge, 0) * CASE WHEN (currency IS NOT NULL AND currency <> 'NRS') THEN coalesce(fx_rate, 1) ELSE 1 END END), 0), 2) AS tariff,
    round_even(coalesce(sum(CASE WHEN code = 'RC' THEN coalesce(plan_amount, 0) * CASE WHEN (currency IS NOT NULL AND currency <> 'NRS') THEN coalesce(fx_rate, 1) ELSE 1 END END), 0), 2) AS plan,
    round_even(CASE WHEN code = 'RC'
      THEN coalesce(sum((coalesce(room_charge, 0) + coalesce(plan_amount, 0)) * CASE WHEN (currency IS NOT NULL AND currency <> 'NRS') THEN coalesce(fx_rate, 1) ELSE 1 END), 0)
      ELSE coalesce(sum(coalesce(total, 0)), 0) END, 2) AS total
  FROM y GROUP BY code), rbd AS (
  SELECT
    coalesce(sum(CASE WHEN code = 'RC' THEN tariff END), 0) AS room_tariff,
    coalesce(sum(CASE WHEN code = 'RC' THEN plan END), 0) AS room_plan,
    coalesce(sum(CASE WHEN code = 'RC' THEN total END), 0) AS room,
    coalesce(sum(CASE WHEN code = 'RES' THEN total END), 0) AS food,
    coalesce(sum(CASE WHEN code IN ('BAR', 'MBAR') THEN total END), 0) AS beverage,
    coalesce(sum(CASE WHEN code IN ('SPA', 'FLT') THEN total END), 0) AS spa,
    coalesce(sum(CASE WHEN code = 'LAU' THEN total END), 0) AS laundry,
    coalesce(sum(CASE WHEN code = 'BAK' THEN total END), 0) AS bakery,
    coalesce(sum(CASE WHEN code = 'COF' THEN total END), 0) AS coffee,
    coalesce(sum(CASE WHEN code NOT IN ('RC', 'RES', 'BAR', 'MBAR', 'SPA', 'FLT', 'LAU', 'BAK', 'COF') THEN total END), 0) AS other
  FROM rbc),
ce AS (SELECT act.net, coalesce(cls.category, 'OTHER') AS category FROM act LEFT JOIN cls USING (code) WHERE act.type = 'E' AND act.net <> 0),
inc AS (SELECT
    round_even(coalesce(sum(net), 0), 2) AS gl_revenue,
    round_even(coalesce(sum(CASE WHEN code <> '400016' THEN net END), 0), 2) AS operational_income,
    round_even(coalesce(sum(CASE WHEN code = '400016' THEN net END), 0), 2) AS below_line_income
  FROM act WHERE type = 'I'),
ex AS (SELECT
    round_even(coalesce(sum(CASE WHEN category = 'DIRECT' THEN net END), 0), 2) AS direct,
    round_even(coalesce(sum(CASE WHEN category = 'INDIRECT' THEN net END), 0), 2) AS indirect,
    round_even(coalesce(sum(CASE WHEN category = 'OTHER' THEN net END), 0), 2) AS other_expenses
  FROM ce)
SELECT DATE '2024-07-17' AS date_from, DATE '2025-06-30' AS date_to, gl_revenue, operational_income, below_line_income,
       direct, indirect, other_expenses, 0 AS payroll, direct + indirect + other_expenses AS total_expenses,
       gl_revenue - (direct + indirect + other_expenses) AS net_profit,
       (SELECT room + food + beverage + spa + laundry + bakery + coffee + other FROM rbd) AS bill_revenue
FROM inc, ex
