-- needs: silver_reports, table_rows
-- One row per table cell with its column header.
SELECT r.file_path, r.table_index, r.row_index, (z.k - 1)::INTEGER AS column_index,
       r.headers[z.k] AS header, r.cells[z.k] AS value
FROM table_rows r, (SELECT unnest(range(1, len(r.cells) + 1)) AS k) z
