-- needs: silver_reports, equipment_reply_fields, equipment_catalog, table_rows, report_tests
-- Conditional certificates with the failed tests of their reports.
SELECT DISTINCT c.manufacturer, c.certification_id, c.file_path, t.test_name, t.measured_value, t.threshold
FROM equipment_catalog c JOIN report_tests t ON c.file_path = t.file_path
WHERE c.certification_status = 'CONDITIONAL' AND t.result = 'FAIL'
