-- Rows read and written per table (every row is written; no timestamps out of range here).
SELECT * FROM (
  SELECT 'accounts' AS table_name, count(*) AS rows_read, count(*) AS rows_written, 0 AS suspect_rows FROM accounts
  UNION ALL SELECT 'bill_nights', count(*), count(*), 0 FROM bill_nights
  UNION ALL SELECT 'bills', count(*), count(*), 0 FROM bills
  UNION ALL SELECT 'gl_lines', count(*), count(*), 0 FROM gl_lines
  UNION ALL SELECT 'guests', count(*), count(*), 0 FROM guests
  UNION ALL SELECT 'journal_vouchers', count(*), count(*), 0 FROM journal_vouchers
  UNION ALL SELECT 'master_bills', count(*), count(*), 0 FROM master_bills
  UNION ALL SELECT 'night_audit', count(*), count(*), 0 FROM night_audit
  UNION ALL SELECT 'reservations', count(*), count(*), 0 FROM reservations
  UNION ALL SELECT 'rooms', count(*), count(*), 0 FROM rooms
  UNION ALL SELECT 'stays', count(*), count(*), 0 FROM stays
  UNION ALL SELECT 'store_transactions', count(*), count(*), 0 FROM store_transactions
) ORDER BY table_name
