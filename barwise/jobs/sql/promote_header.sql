-- Column names from each page's first row of four header cells, with the layout flag.
WITH tbl AS (
  SELECT page_id, regexp_extract_all(html, '(?is)<table\b.*?</table>')[3] AS t FROM listing_pages
),
rows_ AS (
  SELECT page_id, unnest(regexp_extract_all(t, '(?is)<tr\b.*?</tr>')) AS r,
    unnest(generate_series(0, len(regexp_extract_all(t, '(?is)<tr\b.*?</tr>')) - 1)) AS row_no
  FROM tbl WHERE t IS NOT NULL
),
heads AS (
  SELECT page_id,
    list_transform(regexp_extract_all(r, '(?is)<th\b[^>]*>(.*?)</th>', 1),
      lambda x: replace(replace(replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(x, '<[^>]*>', '', 'g'),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''),
           '&nbsp;', ' '), '&ndash;', '–'), '&mdash;', '—'), '&amp;', '&')) AS names, row_no
  FROM rows_
),
firsth AS (
  SELECT page_id, names FROM heads WHERE len(names) = 4
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY row_no) = 1
)
SELECT t.page_id, f.names[1] AS name1,
  CASE WHEN coalesce(f.names[1] = 'IB Symbol', false) THEN 'Product Description' ELSE f.names[2] END AS name2,
  f.names[3] AS name3, f.names[4] AS name4, coalesce(f.names[1] = 'IB Symbol', false) AS header_ok
FROM tbl t LEFT JOIN firsth f ON f.page_id = t.page_id
WHERE t.t IS NOT NULL
