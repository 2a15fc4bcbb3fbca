-- Cost of each filled parent order against the midpoint at its request.
WITH last AS (
  SELECT account, order_id, filled, avg_fill_price FROM order_status
  QUALIFY row_number() OVER (PARTITION BY account, order_id ORDER BY ts DESC, seq DESC) = 1
),
filled AS (
  SELECT DISTINCT i.parent_id, i.account, i.symbol, i.action, i.ts, l.filled, l.avg_fill_price
  FROM intents i JOIN last l ON l.account = i.account AND l.order_id = i.parent_id WHERE l.filled > 0
),
quoted AS (
  SELECT f.*, (SELECT arg_max(q.price, (q.ts, q.seq)) FROM quote_ticks q WHERE q.symbol = f.symbol AND q.field = 1 AND q.price > 0
      AND q.ts <= f.ts AND CAST(q.ts AS DATE) = CAST(f.ts AS DATE)) AS bid,
    (SELECT arg_max(q.price, (q.ts, q.seq)) FROM quote_ticks q WHERE q.symbol = f.symbol AND q.field = 2 AND q.price > 0
      AND q.ts <= f.ts AND CAST(q.ts AS DATE) = CAST(f.ts AS DATE)) AS ask
  FROM filled f
),
costed AS (
  SELECT *, (bid + ask) / 2 AS mid, (avg_fill_price - (bid + ask) / 2) * filled * CASE WHEN action = 'BUY' THEN 1 ELSE -1 END AS c FROM quoted
)
SELECT parent_id, account, symbol, action, filled, avg_fill_price, bid, ask, mid, round(c, 4) AS cost,
  round(10000 * c / (mid * filled), 4) AS cost_bps FROM costed
