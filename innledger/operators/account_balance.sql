-- All-time debits, credits, balance and line count per account.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), a AS (
  SELECT upper(trim(code, (SELECT s FROM ws))) AS code, trim(name, (SELECT s FROM ws)) AS name, upper(trim(parent_code, (SELECT s FROM ws))) AS parent_code, upper(trim(type, (SELECT s FROM ws))) AS type, level,
         opening_balance, upper(trim(opening_side, (SELECT s FROM ws))) AS opening_side
  FROM accounts), gl AS (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS voucher_no, upper(trim(account_code, (SELECT s FROM ws))) AS account_code, upper(trim(side, (SELECT s FROM ws))) AS side, amount FROM gl_lines)
SELECT a.code, a.name, a.type,
       coalesce(sum(CASE WHEN gl.side = 'DR' THEN coalesce(gl.amount, 0) END), 0) AS debits,
       coalesce(sum(CASE WHEN gl.side = 'CR' THEN coalesce(gl.amount, 0) END), 0) AS credits,
       coalesce(sum(CASE WHEN gl.side = 'DR' THEN coalesce(gl.amount, 0) END), 0) - coalesce(sum(CASE WHEN gl.side = 'CR' THEN coalesce(gl.amount, 0) END), 0) AS balance,
       count(gl.account_code) AS lines
FROM a LEFT JOIN gl ON gl.account_code = a.code
GROUP BY a.code, a.name, a.type ORDER BY a.code
