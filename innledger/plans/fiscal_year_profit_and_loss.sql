-- Profit and loss of every 17 July fiscal year in the window, each clipped to the window.
WITH RECURSIVE ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), a AS (
  SELECT upper(trim(code, (SELECT s FROM ws))) AS code, trim(name, (SELECT s FROM ws)) AS name, upper(trim(parent_code, (SELECT s FROM ws))) AS parent_code, upper(trim(type, (SELECT s FROM ws))) AS type, level,
         opening_balance, upper(trim(opening_side, (SELECT s FROM ws))) AS opening_side
  FROM accounts), gl AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, upper(trim(account_code, (SELECT s FROM ws))) AS account_code, upper(trim(side, (SELECT s FROM ws))) AS side, amount FROM gl_lines), st AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, txn_ts, trim(ref, (SELECT s FROM ws)) AS ref, amount FROM store_transactions), jv AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, entry_ts FROM journal_vouchers), pm AS (SELECT code, coalesce(parent_code, '') AS parent FROM a WHERE type = 'E'),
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
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false), fy AS (SELECT make_date(y, 7, 17) AS fy_start, greatest(make_date(y, 7, 17), DATE '2023-07-01') AS date_from,
                 least(make_date(y + 1, 7, 16), DATE '2025-06-30') AS date_to FROM range(2022, 2025) t(y)),
act AS (
  SELECT fy.fy_start, a.code, a.type,
         round_even(CASE WHEN a.type = 'I'
              THEN coalesce(sum(CASE WHEN gl.side = 'CR' THEN coalesce(gl.amount, 0) END), 0) - coalesce(sum(CASE WHEN gl.side = 'DR' THEN coalesce(gl.amount, 0) END), 0)
              ELSE coalesce(sum(CASE WHEN gl.side = 'DR' THEN coalesce(gl.amount, 0) END), 0) - coalesce(sum(CASE WHEN gl.side = 'CR' THEN coalesce(gl.amount, 0) END), 0) END, 2) AS net
  FROM fy, gl JOIN a ON a.code = gl.account_code
  WHERE a.type IN ('I', 'E')
    AND (EXISTS (SELECT 1 FROM st WHERE st.voucher_no = gl.voucher_no AND CAST(st.txn_ts AS DATE) BETWEEN fy.date_from AND fy.date_to)
      OR EXISTS (SELECT 1 FROM jv WHERE jv.voucher_no = gl.voucher_no AND CAST(jv.entry_ts AS DATE) BETWEEN fy.date_from AND fy.date_to))
  GROUP BY fy.fy_start, a.code, a.type),
ce AS (SELECT act.fy_start, act.net, coalesce(cls.category, 'OTHER') AS category FROM act LEFT JOIN cls USING (code) WHERE act.type = 'E' AND act.net <> 0),
inc AS (SELECT fy_start, round_even(sum(net), 2) AS gl_revenue,
               round_even(coalesce(sum(CASE WHEN code <> '400016' THEN net END), 0), 2) AS operational_income,
               round_even(coalesce(sum(CASE WHEN code = '400016' THEN net END), 0), 2) AS below_line_income
        FROM act WHERE type = 'I' GROUP BY fy_start),
ex AS (SELECT fy_start,
              round_even(coalesce(sum(CASE WHEN category = 'DIRECT' THEN net END), 0), 2) AS direct,
              round_even(coalesce(sum(CASE WHEN category = 'INDIRECT' THEN net END), 0), 2) AS indirect,
              round_even(coalesce(sum(CASE WHEN category = 'OTHER' THEN net END), 0), 2) AS other_expenses
       FROM ce GROUP BY fy_start),
bx AS (
  SELECT fy.fy_start, CASE WHEN code IS NULL OR code = '' THEN 'MIS' ELSE code END AS code, room_charge, plan_amount, total, currency, fx_rate
  FROM fy JOIN lb ON lb.day BETWEEN fy.date_from AND fy.date_to),
brc AS (
  SELECT fy_start, code,
    round_even(CASE WHEN code = 'RC'
      THEN coalesce(sum((coalesce(room_charge, 0) + coalesce(plan_amount, 0)) * CASE WHEN (currency IS NOT NULL AND currency <> 'NRS') THEN coalesce(fx_rate, 1) ELSE 1 END), 0)
      ELSE coalesce(sum(coalesce(total, 0)), 0) END, 2) AS total
  FROM bx WHERE code NOT IN ('ACR', 'PMT', 'RCT', 'MB', 'CR', 'ADV', 'CADV') GROUP BY fy_start, code),
br AS (SELECT fy_start, sum(total) AS bill_revenue FROM brc GROUP BY fy_start)
SELECT fy.fy_start, fy.date_from, fy.date_to,
       coalesce(gl_revenue, 0) AS gl_revenue, coalesce(operational_income, 0) AS operational_income,
       coalesce(below_line_income, 0) AS below_line_income, coalesce(direct, 0) AS direct, coalesce(indirect, 0) AS indirect,
       coalesce(other_expenses, 0) AS other_expenses, 0 AS payroll,
       coalesce(direct, 0) + coalesce(indirect, 0) + coalesce(other_expenses, 0) AS total_expenses,
       coalesce(gl_revenue, 0) - (coalesce(direct, 0) + coalesce(indirect, 0) + coalesce(other_expenses, 0)) AS net_profit,
       coalesce(bill_revenue, 0) AS bill_revenue
FROM fy LEFT JOIN inc USING (fy_start) LEFT JOIN ex USING (fy_start) LEFT JOIN br USING (fy_start)
ORDER BY fy.fy_start
