-- Exit of each plain breakout entry: a later flat position report (judged at the next bar), else a close
-- through the far side, else the 15:10 bar.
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
),
ex AS (
  SELECT e.symbol, e.session, b.ts AS exit_ts,
    CASE WHEN (e.side = 'BUY' AND b.close < e.or_low) OR (e.side = 'SELL' AND b.close > e.or_high)
      THEN 'reversal' ELSE 'time' END AS exit_reason,
    b.close AS exit_close
  FROM entry e JOIN clean b ON b.symbol = e.symbol AND b.session = e.session AND b.ts > e.ts
  WHERE (e.side = 'BUY' AND b.close < e.or_low) OR (e.side = 'SELL' AND b.close > e.or_high)
    OR CAST(b.ts AS TIME) >= TIME '15:10'
  QUALIFY row_number() OVER (PARTITION BY e.symbol, e.session ORDER BY b.ts) = 1
),
fl AS (
  SELECT e.symbol, e.session, min(p.ts) AS flat_ts
  FROM entry e JOIN positions p ON p.symbol = e.symbol AND CAST(p.ts AS DATE) = e.session
    AND p.position = 0 AND p.ts > e.decision_ts
  GROUP BY e.symbol, e.session
),
fb AS (
  SELECT f.symbol, f.session, b.ts AS flat_exit_ts, b.close AS flat_close
  FROM fl f JOIN entry e ON e.symbol = f.symbol AND e.session = f.session
  JOIN clean b ON b.symbol = f.symbol AND b.session = f.session AND b.ts > e.ts
    AND b.ts + INTERVAL 5 MINUTE >= f.flat_ts
  QUALIFY row_number() OVER (PARTITION BY f.symbol, f.session ORDER BY b.ts) = 1
)
SELECT e.symbol, e.session, e.side, e.ts AS entry_ts,
  CASE WHEN fb.flat_exit_ts IS NOT NULL AND (x.exit_ts IS NULL OR fb.flat_exit_ts <= x.exit_ts)
    THEN fb.flat_exit_ts ELSE x.exit_ts END AS exit_ts,
  CASE WHEN fb.flat_exit_ts IS NOT NULL AND (x.exit_ts IS NULL OR fb.flat_exit_ts <= x.exit_ts)
    THEN 'flat' ELSE x.exit_reason END AS exit_reason,
  CASE WHEN fb.flat_exit_ts IS NOT NULL AND (x.exit_ts IS NULL OR fb.flat_exit_ts <= x.exit_ts)
    THEN fb.flat_close ELSE x.exit_close END AS exit_close
FROM entry e LEFT JOIN ex x ON x.symbol = e.symbol AND x.session = e.session
LEFT JOIN fb ON fb.symbol = e.symbol AND fb.session = e.session
