-- Open orders on account-symbols whose latest position is flat.
WITH last AS (
  SELECT account, order_id, symbol, status FROM order_status
  QUALIFY row_number() OVER (PARTITION BY account, order_id ORDER BY ts DESC, seq DESC) = 1
),
pos AS (
  SELECT account, symbol, position FROM positions
  QUALIFY row_number() OVER (PARTITION BY account, symbol ORDER BY ts DESC, seq DESC) = 1
)
SELECT l.account, l.symbol, l.order_id, l.status FROM last l
WHERE l.status IN ('PreSubmitted', 'Submitted')
  AND EXISTS (SELECT 1 FROM pos p WHERE p.account = l.account AND p.symbol = l.symbol AND p.position = 0)
