-- Lines dated through store transactions, per three-character voucher prefix.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), gl AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, upper(trim(account_code, (SELECT s FROM ws))) AS account_code, upper(trim(side, (SELECT s FROM ws))) AS side, amount FROM gl_lines), st AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, txn_ts, trim(ref, (SELECT s FROM ws)) AS ref, amount FROM store_transactions)
SELECT left(voucher_no, 3) AS prefix, count(DISTINCT voucher_no) AS vouchers, count(*) AS lines
FROM gl WHERE EXISTS (SELECT 1 FROM st WHERE st.voucher_no = gl.voucher_no AND CAST(st.txn_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30')
GROUP BY prefix ORDER BY prefix
