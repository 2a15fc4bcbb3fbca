-- First Filled or Cancelled callback per order, kept when placed through the API.
WITH first AS (
  SELECT account, order_id, symbol, status, ts, is_api FROM order_status
  WHERE status IN ('Filled', 'Cancelled')
  QUALIFY row_number() OVER (PARTITION BY account, order_id ORDER BY ts, seq) = 1
)
SELECT account, order_id, symbol, status, ts, CAST(ts AS DATE) AS day FROM first WHERE is_api
