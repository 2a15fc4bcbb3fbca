-- Limit price snapped to the 0.05 grid: quotient rounded half to even, times the tick, 2 decimals.
SELECT parent_id, limit_price,
  round_even(round_even(limit_price / CAST(0.05 AS DOUBLE), 0) * CAST(0.05 AS DOUBLE), 2) AS limit_tick
FROM intents
