-- Each posting day with its date on the stand-in BS calendar.
WITH ws AS (SELECT (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s), b AS (
  SELECT trim(bill_no, (SELECT s FROM ws)) AS bill_no, bill_ts, upper(trim(code, (SELECT s FROM ws))) AS code, upper(trim(room_no, (SELECT s FROM ws))) AS room_no, total, room_charge,
         plan_amount, upper(trim(currency, (SELECT s FROM ws))) AS currency, fx_rate, vat, tax, discount, comp_amount, cash_amount,
         credit_amount, food_amount, beverage_amount, pay_mode, trim(receipt_no, (SELECT s FROM ws)) AS receipt_no,
         trim(guest_name, (SELECT s FROM ws)) AS guest_name, trim(customer_name, (SELECT s FROM ws)) AS customer_name, is_void, nights,
         arrival_ts, departure_ts
  FROM bills),
lb AS (SELECT *, CAST(bill_ts AS DATE) AS day FROM b WHERE is_void IS NULL OR is_void = false), yrs AS (SELECT CAST(y AS INTEGER) AS bs_year,
                 ((y - 56) % 4 = 0 AND (y - 56) % 100 <> 0) OR (y - 56) % 400 = 0 AS leap
          FROM range(2040, 2101) t(y)),
mon AS (SELECT bs_year, CAST(m AS INTEGER) AS bs_month,
               [31, 31, 32, 31, 31, 31, 30, 29, 30, 29, 30, 30][m] + CASE WHEN m = 11 AND leap THEN 1 ELSE 0 END AS days
        FROM yrs, range(1, 13) t(m)),
months AS (SELECT bs_year, bs_month, days,
                  CAST(make_date(bs_year - 57, 4, 14) + INTERVAL (coalesce(sum(days) OVER (PARTITION BY bs_year ORDER BY bs_month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) DAY AS DATE) AS start_date
           FROM mon),
cal AS (SELECT CAST(start_date + INTERVAL (k) DAY AS DATE) AS day, bs_year, bs_month, CAST(k + 1 AS INTEGER) AS bs_day, start_date AS month_start
        FROM months, range(0, 32) t(k) WHERE k < days),
pdays AS (SELECT DISTINCT CAST(bill_ts AS DATE) AS day FROM b WHERE bill_ts IS NOT NULL)
SELECT pd.day, c.bs_year, c.bs_month, c.bs_day, ['Baisakh', 'Jestha', 'Ashadh', 'Shrawan', 'Bhadra', 'Ashwin', 'Kartik', 'Mangsir', 'Poush', 'Magh', 'Falgun', 'Chaitra'][c.bs_month] AS bs_month_name,
       CAST(c.bs_day AS VARCHAR) || ' ' || ['Baisakh', 'Jestha', 'Ashadh', 'Shrawan', 'Bhadra', 'Ashwin', 'Kartik', 'Mangsir', 'Poush', 'Magh', 'Falgun', 'Chaitra'][c.bs_month] || ' ' || CAST(c.bs_year AS VARCHAR) AS bs_label,
       CAST(c.bs_year AS VARCHAR) || '/' || lpad(CAST(c.bs_month AS VARCHAR), 2, '0') || '/' || lpad(CAST(c.bs_day AS VARCHAR), 2, '0') AS bs_slash
FROM pdays pd LEFT JOIN cal c ON c.day = pd.day ORDER BY pd.day
