-- Complete watchlist rows, one per broker symbol with the largest id, sorted by symbol.
SELECT broker_symbol, max(con_id) AS con_id
FROM watchlist
WHERE broker_symbol IS NOT NULL AND description IS NOT NULL AND symbol IS NOT NULL AND currency IS NOT NULL AND con_id IS NOT NULL
GROUP BY broker_symbol ORDER BY broker_symbol
