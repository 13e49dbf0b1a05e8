-- Rows of each referring column, and those that are empty or whose value the other table lacks.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), x AS (
  SELECT 'guests.master_bill_id' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM master_bills WHERE CAST(master_bill_id AS VARCHAR) = v) AS broken FROM (SELECT CAST(master_bill_id AS VARCHAR) AS v FROM guests)
  UNION ALL SELECT 'bill_nights.master_bill_id' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM master_bills WHERE CAST(master_bill_id AS VARCHAR) = v) AS broken FROM (SELECT CAST(master_bill_id AS VARCHAR) AS v FROM bill_nights)
  UNION ALL SELECT 'bill_nights.guest_id' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM guests WHERE CAST(guest_id AS VARCHAR) = v) AS broken FROM (SELECT CAST(guest_id AS VARCHAR) AS v FROM bill_nights)
  UNION ALL SELECT 'stays.reservation_id' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM reservations WHERE CAST(reservation_id AS VARCHAR) = v) AS broken FROM (SELECT CAST(reservation_id AS VARCHAR) AS v FROM stays)
  UNION ALL SELECT 'guests.reservation_id' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM reservations WHERE CAST(reservation_id AS VARCHAR) = v) AS broken FROM (SELECT CAST(reservation_id AS VARCHAR) AS v FROM guests)
  UNION ALL SELECT 'stays.room_id' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM rooms WHERE CAST(room_id AS VARCHAR) = v) AS broken FROM (SELECT CAST(room_id AS VARCHAR) AS v FROM stays)
  UNION ALL SELECT 'bills.room_no' AS link, v, v <> '' AND v <> '999' AND NOT EXISTS (SELECT 1 FROM rooms WHERE upper(trim(room_no, (SELECT s FROM ws))) = v) AS broken FROM (SELECT upper(trim(room_no, (SELECT s FROM ws))) AS v FROM bills)
  UNION ALL SELECT 'bill_nights.room_no' AS link, v, v <> '' AND v <> '999' AND NOT EXISTS (SELECT 1 FROM rooms WHERE upper(trim(room_no, (SELECT s FROM ws))) = v) AS broken FROM (SELECT upper(trim(room_no, (SELECT s FROM ws))) AS v FROM bill_nights)
  UNION ALL SELECT 'guests.room_no' AS link, v, v <> '' AND v <> '999' AND NOT EXISTS (SELECT 1 FROM rooms WHERE upper(trim(room_no, (SELECT s FROM ws))) = v) AS broken FROM (SELECT upper(trim(room_no, (SELECT s FROM ws))) AS v FROM guests)
  UNION ALL SELECT 'gl_lines.account_code' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM accounts WHERE upper(trim(code, (SELECT s FROM ws))) = v) AS broken FROM (SELECT upper(trim(account_code, (SELECT s FROM ws))) AS v FROM gl_lines)
  UNION ALL SELECT 'accounts.parent_code' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM accounts WHERE upper(trim(code, (SELECT s FROM ws))) = v) AS broken FROM (SELECT upper(trim(parent_code, (SELECT s FROM ws))) AS v FROM accounts)
  UNION ALL SELECT 'store_transactions.voucher_no' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM gl_lines WHERE upper(trim(voucher_no, (SELECT s FROM ws))) = v) AS broken FROM (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS v FROM store_transactions)
  UNION ALL SELECT 'journal_vouchers.voucher_no' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM gl_lines WHERE upper(trim(voucher_no, (SELECT s FROM ws))) = v) AS broken FROM (SELECT upper(trim(voucher_no, (SELECT s FROM ws))) AS v FROM journal_vouchers)
  UNION ALL SELECT 'bill_items.cover_id' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM covers WHERE CAST(cover_id AS VARCHAR) = v) AS broken FROM (SELECT CAST(cover_id AS VARCHAR) AS v FROM bill_items)
  UNION ALL SELECT 'bill_items.menu_id' AS link, v, v <> '' AND NOT EXISTS (SELECT 1 FROM menu WHERE CAST(menu_id AS VARCHAR) = v) AS broken FROM (SELECT CAST(menu_id AS VARCHAR) AS v FROM bill_items))
SELECT link, count(*) AS rows, count(*) FILTER (coalesce(v, '') = '') AS empty, count(*) FILTER (broken) AS broken, count(DISTINCT v) FILTER (broken) AS broken_values
FROM x GROUP BY link
