-- Unadjusted daily series per futures root from the front contract (smallest expiry on or after the day).
WITH daily AS (
  SELECT symbol, CAST(try_strptime(regexp_replace(date, '[ ,]+', ' ', 'g'), '%Y%m%d') AS DATE) AS session,
    open, high, low, close, volume, fetched_at
  FROM bar_records WHERE bar_size = '1 day' AND regexp_full_match(regexp_replace(date, '[ ,]+', ' ', 'g'), '[0-9]{8}')
    AND try_strptime(regexp_replace(date, '[ ,]+', ' ', 'g'), '%Y%m%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, session ORDER BY fetched_at DESC, open DESC NULLS LAST,
    high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
roots AS (SELECT DISTINCT symbol AS root FROM contracts WHERE sec_type = 'CONTFUT'),
days AS (SELECT DISTINCT session FROM daily),
front AS (
  SELECT r.root, d.session, f.local_symbol, f.con_id, f.expiry, f.multiplier
  FROM roots r CROSS JOIN days d
  JOIN contracts f ON f.sec_type = 'FUT' AND f.symbol = r.root AND f.expiry >= d.session
  QUALIFY row_number() OVER (PARTITION BY r.root, d.session ORDER BY f.expiry, f.con_id) = 1
)
SELECT f.root, f.session, f.local_symbol, f.con_id, f.expiry, f.multiplier, b.open, b.high, b.low, b.close, b.volume
FROM front f JOIN daily b ON b.symbol = f.local_symbol AND b.session = f.session
WHERE b.volume IS DISTINCT FROM 0
