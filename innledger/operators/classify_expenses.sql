-- Expense accounts with non-zero net, by their nearest marked ancestor (at most ten steps).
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
cls AS (SELECT start AS code, coalesce(max(category), 'OTHER') AS category FROM walk GROUP BY start)
SELECT act.code, act.name, act.net, coalesce(cls.category, 'OTHER') AS category
FROM act LEFT JOIN cls USING (code) WHERE act.type = 'E' AND act.net <> 0 ORDER BY code
