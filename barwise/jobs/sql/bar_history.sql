-- Regular-hours clean bars of the 45 days before 2024-04-01.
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
)
SELECT symbol, ts, open, high, low, close, volume FROM clean
WHERE ts >= TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 45 DAY AND ts < TIMESTAMP '2024-04-01 00:00:00'
  AND CAST(ts AS TIME) >= TIME '09:15:00' AND CAST(ts AS TIME) < TIME '15:30:00'
