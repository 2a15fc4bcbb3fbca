-- Per request: acknowledgement flags within five seconds, latest status and executed shares.
WITH f AS (
  SELECT i.account, i.parent_id, i.symbol,
    EXISTS (SELECT 1 FROM order_status s WHERE s.account = i.account AND s.order_id = i.parent_id
            AND s.status IN ('Submitted', 'Filled') AND s.ts >= i.ts AND s.ts <= i.ts + INTERVAL 5 SECOND) AS submitted,
    EXISTS (SELECT 1 FROM executions e WHERE e.account = i.account AND e.order_id = i.parent_id
            AND e.ts >= i.ts AND e.ts <= i.ts + INTERVAL 5 SECOND) AS executed
  FROM intents i
),
last AS (
  SELECT account, order_id, status, filled, remaining FROM order_status
  QUALIFY row_number() OVER (PARTITION BY account, order_id ORDER BY ts DESC, seq DESC) = 1
),
sh AS (
  SELECT account, order_id, sum(shares) AS exec_shares
  FROM (SELECT DISTINCT exec_id, account, order_id, shares FROM executions) GROUP BY account, order_id
)
SELECT f.account, f.parent_id, f.symbol, f.submitted, f.executed, f.submitted OR f.executed AS placed,
  l.status AS latest_status, l.filled, l.remaining, coalesce(s.exec_shares, 0.0) AS exec_shares
FROM f LEFT JOIN last l ON l.account = f.account AND l.order_id = f.parent_id
LEFT JOIN sh s ON s.account = f.account AND s.order_id = f.parent_id
