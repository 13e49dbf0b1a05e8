-- Opening, all-time and fiscal-year movement and balance of every cash-named account.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), a AS (
  SELECT upper(trim(code, (SELECT s FROM ws))) AS code, trim(name, (SELECT s FROM ws)) AS name, upper(trim(parent_code, (SELECT s FROM ws))) AS parent_code, upper(trim(type, (SELECT s FROM ws))) AS type, level,
         opening_balance, upper(trim(opening_side, (SELECT s FROM ws))) AS opening_side
  FROM accounts), gl AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, upper(trim(account_code, (SELECT s FROM ws))) AS account_code, upper(trim(side, (SELECT s FROM ws))) AS side, amount FROM gl_lines), st AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, txn_ts, trim(ref, (SELECT s FROM ws)) AS ref, amount FROM store_transactions), jv AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, entry_ts FROM journal_vouchers), cb AS (
  SELECT a.code, a.name, coalesce(a.parent_code, '') AS parent_code,
         CASE WHEN a.opening_side = 'CR' THEN -coalesce(a.opening_balance, 0) ELSE coalesce(a.opening_balance, 0) END AS opening,
         coalesce(sum(CASE WHEN gl.side = 'DR' THEN coalesce(gl.amount, 0) END), 0) AS all_debits,
         coalesce(sum(CASE WHEN gl.side = 'CR' THEN coalesce(gl.amount, 0) END), 0) AS all_credits,
         count(gl.account_code) AS all_lines,
         coalesce(sum(CASE WHEN gl.side = 'DR' AND (EXISTS (SELECT 1 FROM st WHERE st.voucher_no = gl.voucher_no AND CAST(st.txn_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30')
   OR EXISTS (SELECT 1 FROM jv WHERE jv.voucher_no = gl.voucher_no AND CAST(jv.entry_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30')) THEN coalesce(gl.amount, 0) END), 0) AS fy_debits,
         coalesce(sum(CASE WHEN gl.side = 'CR' AND (EXISTS (SELECT 1 FROM st WHERE st.voucher_no = gl.voucher_no AND CAST(st.txn_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30')
   OR EXISTS (SELECT 1 FROM jv WHERE jv.voucher_no = gl.voucher_no AND CAST(jv.entry_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30')) THEN coalesce(gl.amount, 0) END), 0) AS fy_credits,
         count(CASE WHEN gl.account_code IS NOT NULL AND (EXISTS (SELECT 1 FROM st WHERE st.voucher_no = gl.voucher_no AND CAST(st.txn_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30')
   OR EXISTS (SELECT 1 FROM jv WHERE jv.voucher_no = gl.voucher_no AND CAST(jv.entry_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30')) THEN 1 END) AS fy_lines
  FROM a LEFT JOIN gl ON gl.account_code = a.code
  WHERE upper(a.name) LIKE '%CASH%'
  GROUP BY a.code, a.name, a.parent_code, a.opening_side, a.opening_balance),
cbal AS (
  SELECT code, name, parent_code, round_even(opening, 2) AS opening, round_even(all_debits, 2) AS all_debits,
         round_even(all_credits, 2) AS all_credits, round_even(all_debits - all_credits, 2) AS all_movement, all_lines,
         round_even(fy_debits, 2) AS fy_debits, round_even(fy_credits, 2) AS fy_credits,
         round_even(fy_debits - fy_credits, 2) AS fy_movement, fy_lines,
         round_even(opening + all_debits - all_credits, 2) AS balance_all,
         round_even(opening + fy_debits - fy_credits, 2) AS balance_fy
  FROM cb)
SELECT * FROM cbal ORDER BY code
