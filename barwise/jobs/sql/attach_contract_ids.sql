-- Listing rows with the smallest stock contract id of their broker symbol and the match count.
WITH tbl AS (
  SELECT page_id, regexp_extract_all(html, '(?is)<table\b.*?</table>')[3] AS t FROM listing_pages
),
rows_ AS (
  SELECT page_id, unnest(regexp_extract_all(t, '(?is)<tr\b.*?</tr>')) AS r,
    unnest(generate_series(0, len(regexp_extract_all(t, '(?is)<tr\b.*?</tr>')) - 1)) AS row_no
  FROM tbl WHERE t IS NOT NULL
),
cells_rows AS (
  SELECT page_id, row_no,
    list_transform(regexp_extract_all(r, '(?is)<td\b[^>]*>(.*?)</td>', 1),
      lambda x: replace(replace(replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(x, '<[^>]*>', '', 'g'),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''),
           '&nbsp;', ' '), '&ndash;', '–'), '&mdash;', '—'), '&amp;', '&')) AS cells
  FROM rows_
),
listing AS (
  SELECT page_id, CAST(row_no AS INTEGER) AS row_no, cells[1] AS broker_symbol, cells[2] AS description,
    cells[3] AS symbol, cells[4] AS currency
  FROM cells_rows WHERE len(cells) = 4
),
ids AS (SELECT symbol, min(con_id) AS con_id, count(*) AS match_count FROM contracts WHERE sec_type = 'STK' GROUP BY symbol)
SELECT l.*, i.con_id, coalesce(i.match_count, 0) AS match_count FROM listing l LEFT JOIN ids i ON i.symbol = l.broker_symbol
