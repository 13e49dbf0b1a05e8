-- Every expense account with parent and level.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), a AS (
  SELECT upper(trim(code, (SELECT s FROM ws))) AS code, trim(name, (SELECT s FROM ws)) AS name, upper(trim(parent_code, (SELECT s FROM ws))) AS parent_code, upper(trim(type, (SELECT s FROM ws))) AS type, level,
         opening_balance, upper(trim(opening_side, (SELECT s FROM ws))) AS opening_side
  FROM accounts)
SELECT code, name, coalesce(parent_code, '') AS parent_code, coalesce(level, 0) AS level FROM a WHERE type = 'E' ORDER BY code
