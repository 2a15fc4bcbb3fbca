-- Scale-out bracket per two-target request: sizes 40 and 60, increment target2 - target1.
WITH r AS (SELECT *, CASE action WHEN 'BUY' THEN 'SELL' WHEN 'SELL' THEN 'BUY' END AS opp
           FROM intents WHERE target2 IS NOT NULL)
SELECT account, parent_id AS order_id, CAST(NULL AS BIGINT) AS parent_id, symbol, action, 'LMT' AS order_type,
  quantity, limit_price, CAST(NULL AS DOUBLE) AS aux_price, false AS transmit,
  CAST(NULL AS INTEGER) AS scale_first_size, CAST(NULL AS INTEGER) AS scale_next_size,
  CAST(NULL AS DOUBLE) AS scale_increment, CAST(NULL AS DOUBLE) AS trigger_price,
  CAST(NULL AS DOUBLE) AS adjusted_stop_price FROM r
UNION ALL
SELECT account, parent_id + 1, parent_id, symbol, opp, 'LMT', quantity, target1, NULL, false,
  40, 60, target2 - target1, NULL, NULL FROM r
UNION ALL
SELECT account, parent_id + 2, parent_id, symbol, opp, 'STP', quantity, NULL, stop_price, true,
  NULL, NULL, NULL, trigger_price, adjusted_stop_price FROM r
