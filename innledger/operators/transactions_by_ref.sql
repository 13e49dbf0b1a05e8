-- Store transactions per reference type over the range.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), st AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, txn_ts, trim(ref, (SELECT s FROM ws)) AS ref, amount FROM store_transactions)
SELECT ref, count(*) AS rows, sum(coalesce(amount, 0)) AS amount, count(voucher_no) AS with_voucher,
       coalesce(sum(CASE WHEN voucher_no IS NOT NULL THEN coalesce(amount, 0) END), 0) AS amount_with_voucher
FROM st WHERE CAST(txn_ts AS DATE) BETWEEN DATE '2024-07-17' AND DATE '2025-06-30'
GROUP BY ref ORDER BY ref
