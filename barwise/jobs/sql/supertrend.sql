-- SuperTrend(14, 2): ratcheting ATR bands, the line and its direction per symbol.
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
num AS (SELECT symbol, ts, i, high, low, close,
  CASE WHEN pc IS NULL THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr FROM p),
seed AS (SELECT symbol, sum(tr) / 14 AS s FROM num WHERE i < 14 GROUP BY symbol HAVING count(*) = 14),
atr(symbol, i, a) AS (
  SELECT n.symbol, n.i, s.s FROM num n JOIN seed s ON s.symbol = n.symbol WHERE n.i = 13
  UNION ALL
  SELECT n.symbol, n.i, (1 - CAST(1 AS DOUBLE) / 14) * r.a + (CAST(1 AS DOUBLE) / 14) * n.tr
  FROM atr r JOIN num n ON n.symbol = r.symbol AND n.i = r.i + 1
),
bars AS (SELECT n.*, a.a AS atr FROM num n LEFT JOIN atr a ON a.symbol = n.symbol AND a.i = n.i),
st(symbol, i, c, u, l, line) AS (
  SELECT symbol, i, close, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM bars WHERE i = 13 AND atr IS NOT NULL
  UNION ALL
  SELECT symbol, i, c, u, l,
    CASE WHEN prev_line = prev_u THEN (CASE WHEN c <= u THEN u ELSE l END)
         WHEN prev_line = prev_l THEN (CASE WHEN c >= l THEN l ELSE u END)
         ELSE CAST(0 AS DOUBLE) END
  FROM (
    SELECT b.symbol, b.i, b.close AS c, s.u AS prev_u, s.l AS prev_l, s.line AS prev_line,
      CASE WHEN (b.high + b.low) / 2 + CAST(2 AS DOUBLE) * b.atr < s.u OR s.c > s.u THEN (b.high + b.low) / 2 + CAST(2 AS DOUBLE) * b.atr ELSE s.u END AS u,
      CASE WHEN (b.high + b.low) / 2 - CAST(2 AS DOUBLE) * b.atr > s.l OR s.c < s.l THEN (b.high + b.low) / 2 - CAST(2 AS DOUBLE) * b.atr ELSE s.l END AS l
    FROM st s JOIN bars b ON b.symbol = s.symbol AND b.i = s.i + 1
  )
)
SELECT b.symbol, b.ts, coalesce(s.u, 0.0) AS upper, coalesce(s.l, 0.0) AS lower, coalesce(s.line, 0.0) AS st,
  CASE WHEN coalesce(s.line, 0.0) <= 0 THEN NULL WHEN b.close < s.line THEN 'down' ELSE 'up' END AS direction
FROM bars b LEFT JOIN st s ON s.symbol = b.symbol AND s.i = b.i
