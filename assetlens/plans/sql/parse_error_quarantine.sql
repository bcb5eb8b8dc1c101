-- Parser outputs whose error_status is present and not JSON null.
SELECT file_path, file_size_bytes, ingested_at, parsed_doc
FROM parsed_reports
WHERE coalesce(json_type(parsed_doc, '$.error_status'), 'NULL') <> 'NULL'
