-- Runs of expected five-minute bars that were never fetched in finished form.
WITH t AS (
  SELECT symbol, fetched_at, coalesce(
    try_strptime(regexp_replace(trim(date), '[ ,]+', ' '), '%Y%m%d %H:%M:%S'),
    try_strptime(trim(date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(date), '%d-%m-%Y %H:%M')) AS ts
  FROM bar_records WHERE bar_size = '5 mins'
), r AS (SELECT * FROM t WHERE ts IS NOT NULL),
days AS (SELECT DISTINCT CAST(ts AS DATE) AS session FROM r),
s AS (SELECT symbol, CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day FROM r GROUP BY symbol),
missing AS (
  SELECT symbol, session, n, session + INTERVAL 555 MINUTE + n * INTERVAL 5 MINUTE AS ts
  FROM s JOIN days ON session BETWEEN first_day AND last_day, range(75) AS x(n)
  WHERE (symbol, session + INTERVAL 555 MINUTE + n * INTERVAL 5 MINUTE) NOT IN (
    SELECT (symbol, ts) FROM r WHERE ts + INTERVAL 5 MINUTE <= fetched_at)
), runs AS (SELECT *, n - row_number() OVER (PARTITION BY symbol, session ORDER BY n) AS run FROM missing)
SELECT symbol, session, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS missing_bars
FROM runs GROUP BY symbol, session, run
