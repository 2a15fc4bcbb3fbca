-- Trading hours of every stock and listed day in UTC, with its ticks inside and outside its sessions.
WITH entries AS (
  SELECT DISTINCT con_id, symbol, time_zone, unnest(string_split(trading_hours, ';')) AS e FROM contracts WHERE sec_type = 'STK'
),
sessions AS (
  SELECT con_id, symbol, time_zone, strptime(e[1:13], '%Y%m%d:%H%M') AS s, strptime(e[15:], '%Y%m%d:%H%M') AS t
  FROM entries WHERE regexp_full_match(e, '\d{8}:\d{4}-\d{8}:\d{4}')
),
days AS (
  SELECT con_id, symbol, CAST(s AS DATE) AS day FROM sessions
  UNION SELECT con_id, symbol, CAST(strptime(e[1:8], '%Y%m%d') AS DATE) FROM entries WHERE regexp_full_match(e, '\d{8}:CLOSED')
),
hours AS (
  SELECT con_id, CAST(s AS DATE) AS day, min(timezone('UTC', timezone(time_zone, s))) AS open_utc, max(timezone('UTC', timezone(time_zone, t))) AS close_utc
  FROM sessions GROUP BY ALL
),
seen AS (SELECT DISTINCT seq, symbol, ts FROM ticks),
inside AS (SELECT DISTINCT con_id, CAST(s AS DATE) AS day, seq FROM seen JOIN sessions USING (symbol) WHERE ts >= s AND ts < t),
outside AS (
  SELECT d.con_id, d.day, seq FROM seen JOIN days d ON d.symbol = seen.symbol AND d.day = CAST(ts AS DATE)
  WHERE NOT EXISTS (SELECT 1 FROM inside i WHERE i.con_id = d.con_id AND i.seq = seen.seq)
)
SELECT con_id, day, symbol, open_utc, close_utc,
  (SELECT count(*) FROM inside i WHERE i.con_id = d.con_id AND i.day = d.day) AS ticks_inside,
  (SELECT count(*) FROM outside o WHERE o.con_id = d.con_id AND o.day = d.day) AS ticks_outside
FROM days d LEFT JOIN hours h USING (con_id, day)
