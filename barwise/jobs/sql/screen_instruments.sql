-- Optionable NSE stocks whose latest last price is strictly between 0 and 2 USD at 83 rupees.
WITH lastp AS (
  SELECT symbol, price AS last FROM quote_ticks WHERE field = 4
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1
),
screened AS (
  SELECT c.con_id, c.symbol, l.last, l.last / CAST(83 AS DOUBLE) AS usd_price
  FROM contracts c JOIN lastp l ON l.symbol = c.symbol
  WHERE c.sec_type = 'STK' AND c.exchange = 'NSE' AND c.has_options
    AND l.last / CAST(83 AS DOUBLE) > 0 AND l.last / CAST(83 AS DOUBLE) < 2
)
SELECT * FROM screened
