-- needs: silver_reports, table_rows
-- Data rows of test tables with name, result, measured value and threshold.
SELECT file_path, table_index, row_index,
       cells[list_position(headers, 'Test Name')] AS test_name,
       cells[list_position(headers, 'Result')] AS result,
       cells[list_position(headers, 'Measured Value')] AS measured_value,
       cells[list_position(headers, 'Threshold')] AS threshold
FROM table_rows
WHERE list_contains(headers, 'Test Name') AND list_contains(headers, 'Result')
