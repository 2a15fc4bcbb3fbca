-- Raw-bar problem counts per symbol and bar size.
WITH timed AS (
  SELECT *, CAST(COALESCE(
    CASE WHEN regexp_full_match(d, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y%m%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN try_strptime(d, '%Y%m%d') END,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%d-%m-%Y %H:%M') END
  ) AS TIMESTAMP) AS ts
  FROM (SELECT *, regexp_replace(date, '[ ,]+', ' ', 'g') AS d FROM bar_records)
),
counts AS (
  SELECT symbol, bar_size, count(*) AS rows, count(DISTINCT fetched_at) AS requests,
    count(*) FILTER (WHERE ts IS NULL) AS bad_dates,
    count(*) FILTER (WHERE volume = 0) AS zero_volume,
    count(*) FILTER (WHERE volume IS NULL) AS null_volume,
    count(*) FILTER (WHERE volume < 0) AS negative_volume,
    count(*) FILTER (WHERE open IS NULL) AS null_open
  FROM timed GROUP BY symbol, bar_size
),
distinct_rows AS (
  SELECT symbol, bar_size, count(*) AS n FROM (SELECT DISTINCT * FROM bar_records) GROUP BY symbol, bar_size
),
revised AS (
  SELECT symbol, bar_size, count(*) AS revised_bars FROM (
    SELECT symbol, bar_size, ts FROM (SELECT DISTINCT symbol, bar_size, ts, open, high, low, close, volume FROM timed WHERE ts IS NOT NULL)
    GROUP BY symbol, bar_size, ts HAVING count(*) > 1
  ) GROUP BY symbol, bar_size
)
SELECT c.symbol, c.bar_size, c.rows, c.requests, c.bad_dates, c.zero_volume, c.null_volume, c.negative_volume,
  c.null_open, c.rows - d.n AS repeated, coalesce(r.revised_bars, 0) AS revised_bars
FROM counts c
JOIN distinct_rows d ON d.symbol IS NOT DISTINCT FROM c.symbol AND d.bar_size IS NOT DISTINCT FROM c.bar_size
LEFT JOIN revised r ON r.symbol IS NOT DISTINCT FROM c.symbol AND r.bar_size IS NOT DISTINCT FROM c.bar_size
