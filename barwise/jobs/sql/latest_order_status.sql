-- Latest status row per account and order by (ts, seq), values as stored.
SELECT account, order_id, symbol, status, filled, remaining, avg_fill_price, commission, init_margin, maint_margin, ts
FROM order_status
QUALIFY row_number() OVER (PARTITION BY account, order_id ORDER BY ts DESC, seq DESC) = 1
