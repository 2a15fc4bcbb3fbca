-- Orders with a gateway message: what happened, the closest request and the current status.
WITH m AS (
  SELECT DISTINCT ON (seq) * FROM messages WHERE code IN (201, 202, 206, 399, 2137)
), o AS (
  SELECT req_id AS order_id, bool_or(code = 201) AS rejected, bool_or(code = 202) AS cancelled,
    bool_or(code = 206) AS cancel_refused, count(*) FILTER (code IN (399, 2137)) AS warnings,
    arg_max(message, (ts, seq)) AS last_message
  FROM m GROUP BY req_id
), r AS (
  SELECT o.*, (SELECT max(parent_id) FROM intents i WHERE i.parent_id BETWEEN o.order_id - 2 AND o.order_id) AS parent_id FROM o
)
SELECT r.order_id, r.parent_id, i.account, i.symbol, rejected, cancelled, cancel_refused, warnings, last_message,
  (SELECT arg_max(status, (s.ts, s.seq)) FROM order_status s WHERE s.account = i.account AND s.order_id = r.order_id) AS latest_status
FROM r LEFT JOIN intents i ON i.parent_id = r.parent_id
