-- The first five room-charge postings, newest first.
SELECT bill_no, bill_ts, code, room_no, total FROM bills
WHERE upper(trim(code, ' ' || chr(9) || chr(160))) = 'RC'
ORDER BY bill_ts DESC, bill_no DESC LIMIT 5
