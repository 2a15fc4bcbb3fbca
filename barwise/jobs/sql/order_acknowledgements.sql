-- Submitted / executed / placed within five seconds of each request.
WITH f AS (
  SELECT i.account, i.parent_id,
    EXISTS (SELECT 1 FROM order_status s WHERE s.account = i.account AND s.order_id = i.parent_id
            AND s.status IN ('Submitted', 'Filled') AND s.ts >= i.ts AND s.ts <= i.ts + INTERVAL 5 SECOND) AS submitted,
    EXISTS (SELECT 1 FROM executions e WHERE e.account = i.account AND e.order_id = i.parent_id
            AND e.ts >= i.ts AND e.ts <= i.ts + INTERVAL 5 SECOND) AS executed
  FROM intents i
)
SELECT account, parent_id, submitted, executed, submitted OR executed AS placed FROM f
