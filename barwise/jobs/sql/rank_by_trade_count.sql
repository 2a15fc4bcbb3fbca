-- Top 50 screened symbols by distinct trade ticks, ties by symbol.
WITH lastp AS (
  SELECT symbol, price AS last FROM quote_ticks WHERE field = 4
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1
),
screened AS (
  SELECT c.con_id, c.symbol, l.last, l.last / CAST(83 AS DOUBLE) AS usd_price
  FROM contracts c JOIN lastp l ON l.symbol = c.symbol
  WHERE c.sec_type = 'STK' AND c.exchange = 'NSE' AND c.has_options
    AND l.last / CAST(83 AS DOUBLE) > 0 AND l.last / CAST(83 AS DOUBLE) < 2
),
counts AS (SELECT symbol, count(DISTINCT seq) AS n FROM ticks GROUP BY symbol),
top AS (
  SELECT s.symbol, coalesce(c.n, 0) AS trade_count FROM (SELECT DISTINCT symbol FROM screened) s
  LEFT JOIN counts c ON c.symbol = s.symbol ORDER BY trade_count DESC, s.symbol LIMIT 50
)
SELECT CAST(row_number() OVER (ORDER BY trade_count DESC, symbol) AS INTEGER) AS rank, symbol, trade_count,
  count(*) OVER () AS result_count FROM top
