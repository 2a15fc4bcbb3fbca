-- Parsed bar start time of every bar record, repeats included.
SELECT symbol, fetched_at, date, ts, ts IS NOT NULL AS ts_ok
FROM (
  SELECT symbol, fetched_at, date, CAST(COALESCE(
    CASE WHEN regexp_full_match(d, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y%m%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN try_strptime(d, '%Y%m%d') END,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%d-%m-%Y %H:%M') END
  ) AS TIMESTAMP) AS ts
  FROM (SELECT *, regexp_replace(date, '[ ,]+', ' ', 'g') AS d FROM bar_records)
)
