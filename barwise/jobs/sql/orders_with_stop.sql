-- Market parent and opposite stop child per request with a stop and no target.
SELECT account, parent_id AS order_id, CAST(NULL AS BIGINT) AS parent_id, symbol, action, 'MKT' AS order_type,
  quantity, CAST(NULL AS DOUBLE) AS limit_price, CAST(NULL AS DOUBLE) AS aux_price, false AS transmit
FROM intents WHERE stop_price IS NOT NULL AND target1 IS NULL
UNION ALL
SELECT account, parent_id + 1, parent_id, symbol, CASE action WHEN 'BUY' THEN 'SELL' WHEN 'SELL' THEN 'BUY' END,
  'STP', quantity, CAST(NULL AS DOUBLE), stop_price, true
FROM intents WHERE stop_price IS NOT NULL AND target1 IS NULL
