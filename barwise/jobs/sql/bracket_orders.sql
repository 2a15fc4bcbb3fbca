-- Limit parent, opposite take-profit limit and opposite stop per one-target request.
WITH r AS (SELECT *, CASE action WHEN 'BUY' THEN 'SELL' WHEN 'SELL' THEN 'BUY' END AS opp
           FROM intents WHERE target1 IS NOT NULL AND target2 IS NULL)
SELECT account, parent_id AS order_id, CAST(NULL AS BIGINT) AS parent_id, symbol, action, 'LMT' AS order_type,
  quantity, limit_price, CAST(NULL AS DOUBLE) AS aux_price, false AS transmit FROM r
UNION ALL
SELECT account, parent_id + 1, parent_id, symbol, opp, 'LMT', quantity, target1, NULL, false FROM r
UNION ALL
SELECT account, parent_id + 2, parent_id, symbol, opp, 'STP', quantity, NULL, stop_price, true FROM r
