-- Monthly trial balance of the vouchers without a fault.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), gl AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, upper(trim(account_code, (SELECT s FROM ws))) AS account_code, upper(trim(side, (SELECT s FROM ws))) AS side, amount FROM gl_lines), days AS (
  SELECT voucher_no, min(day) AS day FROM (
    SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, CAST(txn_ts AS DATE) AS day FROM store_transactions
    UNION ALL SELECT upper(trim(voucher_no, (SELECT s FROM ws))), CAST(entry_ts AS DATE) FROM journal_vouchers) GROUP BY 1),
good AS (
  SELECT voucher_no FROM gl GROUP BY 1
  HAVING bool_and(amount IS NOT NULL AND coalesce(side IN ('DR', 'CR'), false) AND account_code IN (SELECT upper(trim(code, (SELECT s FROM ws))) FROM accounts))
     AND sum(CASE side WHEN 'DR' THEN amount WHEN 'CR' THEN -amount END) = 0),
posted AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, gl.* FROM gl JOIN good USING (voucher_no) JOIN days USING (voucher_no) WHERE day IS NOT NULL),
monthly AS (
  SELECT month, account_code, coalesce(sum(amount) FILTER (side = 'DR'), 0) AS debits, coalesce(sum(amount) FILTER (side = 'CR'), 0) AS credits, count(*) AS lines
  FROM posted GROUP BY 1, 2)
SELECT *, (SELECT sum(e.debits - e.credits) FROM monthly e WHERE e.account_code = m.account_code AND e.month <= m.month) AS balance FROM monthly m
