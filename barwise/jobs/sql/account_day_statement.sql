-- End-of-day statement per account, each figure looked up for the day on its own.
WITH o AS (
  SELECT account, order_id, CAST(max(ts) AS DATE) AS day, arg_max(status, (ts, seq)) AS status,
    arg_max(filled * avg_fill_price, (ts, seq)) AS turnover,
    arg_max(commission, (ts, seq)) FILTER (commission < 1.7976931348623157e308) AS commission
  FROM order_status GROUP BY ALL
), d AS (
  SELECT account, day, count(*) AS orders, count(*) FILTER (status = 'Filled') AS filled,
    count(*) FILTER (status = 'Cancelled') AS cancelled, sum(turnover) AS turnover, coalesce(sum(commission), 0) AS commission
  FROM o GROUP BY ALL
), f AS (
  SELECT d.account, d.day, arg_max(value, (v.ts, v.seq)) AS value
  FROM d JOIN account_values v ON v.account = d.account AND v.ts < d.day + 1 AND tag = 'AvailableFunds' AND currency = 'INR'
  GROUP BY ALL
), p AS (
  SELECT d.account, d.day, p.symbol, arg_max(position, (p.ts, p.seq)) AS position
  FROM d JOIN positions p ON p.account = d.account AND p.ts < d.day + 1 GROUP BY ALL
)
SELECT d.*, CASE WHEN try_cast(f.value AS DOUBLE) < 1.7976931348623157e308 THEN try_cast(f.value AS DOUBLE) END AS available_funds,
  (SELECT count(*) FROM p WHERE p.account = d.account AND p.day = d.day AND position <> 0) AS open_positions
FROM d LEFT JOIN f USING (account, day)
