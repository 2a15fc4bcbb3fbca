-- First close outside the opening range per symbol-session, judged at bar close, 09:25 to 15:00.
WITH timed AS (
  SELECT symbol, fetched_at, open, high, low, close, volume, CAST(COALESCE(
    CASE WHEN regexp_full_match(d, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y%m%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%d-%m-%Y %H:%M') END
  ) AS TIMESTAMP) AS ts
  FROM (SELECT *, regexp_replace(date, '[ ,]+', ' ', 'g') AS d FROM bar_records WHERE bar_size = '5 mins')
),
newest AS (
  SELECT symbol, ts, open, high, low, close, volume, fetched_at FROM timed
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, open DESC NULLS LAST,
    high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
clean AS (
  SELECT symbol, ts, CAST(ts AS DATE) AS session, open, high, low, close, volume FROM newest
  WHERE ts + INTERVAL 5 MINUTE <= fetched_at AND volume IS DISTINCT FROM 0
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),
ranged AS (
  SELECT *, ts + INTERVAL 5 MINUTE AS decision_ts,
    arg_min(high, ts) OVER s * CAST(1.001 AS DOUBLE) AS or_high,
    arg_min(low, ts) OVER s * CAST(0.999 AS DOUBLE) AS or_low
  FROM clean WINDOW s AS (PARTITION BY symbol, session)
),
entry AS (
  SELECT symbol, session, ts, decision_ts, close, or_high, or_low,
    CASE WHEN close > or_high THEN 'BUY' WHEN close < or_low THEN 'SELL' END AS side
  FROM ranged
  WHERE CAST(decision_ts AS TIME) >= TIME '09:25' AND CAST(decision_ts AS TIME) < TIME '15:00'
    AND (close > or_high OR close < or_low)
  QUALIFY row_number() OVER (PARTITION BY symbol, session ORDER BY ts) = 1
)
SELECT symbol, session, ts, decision_ts, side, close, or_high, or_low FROM entry
