-- Wilder ATR(14) of true range per symbol, seeded with the mean of rows 0-13.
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
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS pc,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i FROM clean),
num AS (SELECT symbol, ts, i,
  CASE WHEN pc IS NULL THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr FROM p),
seed AS (SELECT symbol, sum(tr) / 14 AS s FROM num WHERE i < 14 GROUP BY symbol HAVING count(*) = 14),
rec(symbol, i, a) AS (
  SELECT n.symbol, n.i, s.s FROM num n JOIN seed s ON s.symbol = n.symbol WHERE n.i = 13
  UNION ALL
  SELECT n.symbol, n.i, (1 - CAST(1 AS DOUBLE) / 14) * r.a + (CAST(1 AS DOUBLE) / 14) * n.tr
  FROM rec r JOIN num n ON n.symbol = r.symbol AND n.i = r.i + 1
)
SELECT n.symbol, n.ts, n.tr, coalesce(r.a, 0.0) AS atr
FROM num n LEFT JOIN rec r ON r.symbol = n.symbol AND r.i = n.i
