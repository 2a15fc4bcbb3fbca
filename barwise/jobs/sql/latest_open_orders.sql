-- Per account and symbol, the open order whose latest callback is newest.
WITH last AS (
  SELECT account, order_id, symbol, status, ts, seq FROM order_status
  QUALIFY row_number() OVER (PARTITION BY account, order_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT account, symbol, order_id FROM last WHERE status IN ('PreSubmitted', 'Submitted')
QUALIFY row_number() OVER (PARTITION BY account, symbol ORDER BY ts DESC, seq DESC) = 1
