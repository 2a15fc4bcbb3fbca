-- Each watchlist request with its matching stock contracts (same symbol and currency), or one null row.
WITH stk AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, currency) AS n FROM contracts WHERE sec_type = 'STK'
)
SELECT w.broker_symbol, w.con_id AS request_con_id, coalesce(s.n, 0) AS match_count, s.con_id, s.exchange,
  s.local_symbol, s.long_name, s.industry, s.time_zone
FROM watchlist w LEFT JOIN stk s ON s.symbol = w.broker_symbol AND s.currency = w.currency
WHERE w.broker_symbol IS NOT NULL
