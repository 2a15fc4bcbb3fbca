-- Fifteen-minute bars of positive bid prices, repeated ticks counted once.
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '2000-01-01') AS ts,
  arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (ts, seq)) AS close
FROM (SELECT DISTINCT ON (seq) * FROM quote_ticks) WHERE field = 1 AND price > 0
GROUP BY ALL
