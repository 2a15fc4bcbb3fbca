-- One row per distinct execution id with the instrument of its contract id.
WITH fills AS (SELECT DISTINCT exec_id, account, order_id, con_id, ts, shares, last_liquidity FROM executions)
SELECT f.exec_id, f.account, f.order_id, f.con_id, c.symbol, c.local_symbol, c.sec_type, f.ts, f.shares, f.last_liquidity
FROM fills f LEFT JOIN contracts c ON c.con_id = f.con_id
