-- needs: silver_reports, table_rows, report_tests
-- Tests run, passed and failed, and pass rate per report; copies of a file count once.
WITH d AS (SELECT DISTINCT file_path, table_index, row_index, test_name, result FROM report_tests)
SELECT file_path, count(*)::BIGINT AS tests_run,
       count(*) FILTER (WHERE result = 'PASS')::BIGINT AS tests_passed,
       count(*) FILTER (WHERE result = 'FAIL')::BIGINT AS tests_failed,
       ((2000 * count(*) FILTER (WHERE result = 'PASS') + count(*)) // (2 * count(*)) / 10.0)::DOUBLE AS pass_rate
FROM d GROUP BY file_path
