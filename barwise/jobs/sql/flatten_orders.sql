-- Opposite market order for each non-flat latest position.
WITH last AS (
  SELECT account, symbol, position FROM positions
  QUALIFY row_number() OVER (PARTITION BY account, symbol ORDER BY ts DESC, seq DESC) = 1
)
SELECT account, symbol, position, CASE WHEN position > 0 THEN 'SELL' ELSE 'BUY' END AS action,
  'MKT' AS order_type, CAST(floor(abs(position)) AS DOUBLE) AS quantity
FROM last WHERE position <> 0
