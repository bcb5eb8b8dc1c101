-- needs: silver_reports
-- Data rows of every report table with the header cells of its table, one per silver row copy.
WITH t AS (
  SELECT s.file_path, (x.i - 1)::INTEGER AS table_index, s.table_contents[x.i] AS html
  FROM silver_reports s, (SELECT unnest(range(1, len(s.table_contents) + 1)) AS i) x
  WHERE s.table_contents[x.i] IS NOT NULL
), r AS (
  SELECT file_path, table_index, regexp_extract_all(html, '(?s)<tr(?:\s[^>]*)?>(.*?)</tr>', 1) AS rows FROM t
), h AS (
  SELECT *, list_position(list_transform(rows, lambda x: regexp_matches(x, '<th(?:\s|>)')), true) AS hdr FROM r
), d AS (
  SELECT file_path, table_index,
         CASE WHEN hdr IS NOT NULL AND hdr > 0 THEN regexp_extract_all(rows[hdr], '(?s)<th(?:\s[^>]*)?>(.*?)</th>', 1) END AS headers,
         CASE WHEN hdr IS NOT NULL AND hdr > 0 THEN rows[hdr + 1:] ELSE rows END AS data_rows
  FROM h
)
SELECT d.file_path, d.table_index, (y.j - 1)::INTEGER AS row_index, d.headers,
       regexp_extract_all(d.data_rows[y.j], '(?s)<td(?:\s[^>]*)?>(.*?)</td>', 1) AS cells
FROM d, (SELECT unnest(range(1, len(d.data_rows) + 1)) AS j) y
