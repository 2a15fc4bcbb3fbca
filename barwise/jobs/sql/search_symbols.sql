-- Case-insensitive prefix search of contract symbols per distinct watchlist symbol.
WITH p AS (SELECT DISTINCT broker_symbol AS pattern FROM watchlist WHERE broker_symbol IS NOT NULL),
m AS (
  SELECT p.pattern, c.symbol, c.con_id, c.sec_type FROM p JOIN contracts c ON starts_with(lower(c.symbol), lower(p.pattern))
),
f AS (
  SELECT pattern, count(*) OVER (PARTITION BY pattern) AS n, symbol, con_id, sec_type FROM m
  QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY symbol, con_id) = 1
)
SELECT p.pattern, coalesce(f.n, 0) AS match_count, f.symbol AS first_symbol, f.con_id AS first_con_id,
  f.sec_type AS first_sec_type
FROM p LEFT JOIN f ON f.pattern = p.pattern
