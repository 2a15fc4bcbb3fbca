-- Severity and fatal flag per distinct message seq.
SELECT DISTINCT seq, ts, req_id, code,
  CASE WHEN code IN (2104, 2106, 2158) THEN 'info' WHEN code = 2137 THEN 'notice'
       WHEN code IN (202, 206) THEN 'cancelled' WHEN code = 399 THEN 'warning'
       WHEN code IN (201, 502) THEN 'fatal' ELSE 'error' END AS severity,
  code IN (201, 502) AS fatal
FROM messages
