-- Breakout entries with a seeded prior-day ATR: quantity 75, stop one ATR beyond the far side.
WITH RECURSIVE timed AS (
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
daily AS (
  SELECT symbol, session, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close
  FROM clean GROUP BY symbol, session
),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY session) AS pc,
        row_number() OVER (PARTITION BY symbol ORDER BY session) - 1 AS i FROM daily),
num AS (SELECT symbol, session, close, i,
  CASE WHEN pc IS NULL THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr FROM p),
seed AS (SELECT symbol, sum(tr) / 14 AS s FROM num WHERE i < 14 GROUP BY symbol HAVING count(*) = 14),
rec(symbol, i, a) AS (
  SELECT n.symbol, n.i, s.s FROM num n JOIN seed s ON s.symbol = n.symbol WHERE n.i = 13
  UNION ALL
  SELECT n.symbol, n.i, (1 - CAST(1 AS DOUBLE) / 14) * r.a + (CAST(1 AS DOUBLE) / 14) * n.tr
  FROM rec r JOIN num n ON n.symbol = r.symbol AND n.i = r.i + 1
),
d AS (SELECT n.symbol, n.session, n.close, r.a AS atr FROM num n LEFT JOIN rec r ON r.symbol = n.symbol AND r.i = n.i),
ctx AS (
  SELECT symbol, session, lag(atr) OVER (PARTITION BY symbol ORDER BY session) AS prior_atr FROM d
)
SELECT e.symbol, e.session, e.ts, e.side, e.close, c.prior_atr, CAST(75 AS BIGINT) AS quantity,
  round_even(round_even(CASE WHEN e.side = 'BUY' THEN e.or_low - c.prior_atr ELSE e.or_high + c.prior_atr END / CAST(0.05 AS DOUBLE), 0) * CAST(0.05 AS DOUBLE), 2) AS stop
FROM entry e JOIN ctx c ON c.symbol = e.symbol AND c.session = e.session
WHERE c.prior_atr IS NOT NULL
