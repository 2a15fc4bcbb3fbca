-- Front futures contract (smallest expiry on or after the day) of every root on every daily-bar day.
WITH days AS (
  SELECT DISTINCT CAST(try_strptime(regexp_replace(date, '[ ,]+', ' ', 'g'), '%Y%m%d') AS DATE) AS day
  FROM bar_records WHERE bar_size = '1 day'
    AND regexp_full_match(regexp_replace(date, '[ ,]+', ' ', 'g'), '[0-9]{8}')
    AND try_strptime(regexp_replace(date, '[ ,]+', ' ', 'g'), '%Y%m%d') IS NOT NULL
),
roots AS (SELECT DISTINCT symbol AS root FROM contracts WHERE sec_type = 'CONTFUT')
SELECT r.root, d.day, f.local_symbol, f.multiplier, f.con_id, f.expiry
FROM roots r CROSS JOIN days d
JOIN contracts f ON f.sec_type = 'FUT' AND f.symbol = r.root AND f.expiry >= d.day
QUALIFY row_number() OVER (PARTITION BY r.root, d.day ORDER BY f.expiry, f.con_id) = 1
