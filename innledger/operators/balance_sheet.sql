-- Own balance of every account, and the total with all accounts below it.
WITH RECURSIVE ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), gl AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, upper(trim(account_code, (SELECT s FROM ws))) AS account_code, upper(trim(side, (SELECT s FROM ws))) AS side, amount FROM gl_lines), a AS (
  SELECT upper(trim(code, (SELECT s FROM ws))) AS code, trim(name, (SELECT s FROM ws)) AS name, upper(trim(type, (SELECT s FROM ws))) AS type, coalesce(upper(trim(parent_code, (SELECT s FROM ws))), '') AS parent_code,
         CASE WHEN upper(trim(opening_side, (SELECT s FROM ws))) = 'CR' THEN -1 ELSE 1 END * coalesce(opening_balance, 0) AS opening FROM accounts),
own AS (
  SELECT a.*, opening + coalesce((SELECT sum(CASE side WHEN 'DR' THEN amount WHEN 'CR' THEN -amount END) FROM gl WHERE account_code = a.code), 0) AS own FROM a),
above AS (
  SELECT a.code, p.code AS top FROM a JOIN a p ON p.code = a.parent_code
  UNION SELECT above.code, p.code FROM above JOIN a ON a.code = above.top JOIN a p ON p.code = a.parent_code)
SELECT o.code, o.name, o.type, o.parent_code, o.own, count(b.code) AS below, o.own + coalesce(sum(b.own), 0) AS total
FROM own o LEFT JOIN above ON above.top = o.code AND above.code <> o.code LEFT JOIN own b ON b.code = above.code
GROUP BY o.code, o.name, o.type, o.parent_code, o.own
