-- Landed '.doc' component reports under /landing/equipment_docs/: not hidden, not empty, first version of each path.
SELECT path AS file_path, content AS file_content, length AS file_size_bytes, modificationTime AS file_modified_at
FROM doc_files
WHERE starts_with(path, '/landing/equipment_docs/') AND ends_with(path, '.doc') AND length > 0
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modificationTime) = 1
