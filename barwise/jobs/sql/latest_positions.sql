-- Latest position row per account and symbol by (ts, seq), with its side.
SELECT account, symbol, position, avg_cost,
  CASE WHEN position > 0 THEN 'long' WHEN position < 0 THEN 'short' ELSE 'flat' END AS side, ts
FROM positions
QUALIFY row_number() OVER (PARTITION BY account, symbol ORDER BY ts DESC, seq DESC) = 1
