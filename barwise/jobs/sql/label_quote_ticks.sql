-- Every quote tick with its price field name and delayed flag.
SELECT seq, symbol, ts, field, price, size,
  CASE field WHEN 1 THEN 'bid' WHEN 2 THEN 'ask' WHEN 4 THEN 'last' WHEN 6 THEN 'high' WHEN 7 THEN 'low'
    WHEN 9 THEN 'close' WHEN 66 THEN 'delayed' WHEN 67 THEN 'delayed' WHEN 68 THEN 'delayed'
    WHEN 72 THEN 'delayed' WHEN 73 THEN 'delayed' WHEN 75 THEN 'delayed' END AS field_name,
  field IN (66, 67, 68, 72, 73, 75) AS is_delayed
FROM quote_ticks
