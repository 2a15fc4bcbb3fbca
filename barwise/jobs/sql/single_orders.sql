-- One market (no limit) or limit order per request without a stop.
SELECT account, parent_id AS order_id, CAST(NULL AS BIGINT) AS parent_id, symbol, action,
  CASE WHEN limit_price IS NULL THEN 'MKT' ELSE 'LMT' END AS order_type, quantity, limit_price,
  CAST(NULL AS DOUBLE) AS aux_price, true AS transmit
FROM intents WHERE stop_price IS NULL
