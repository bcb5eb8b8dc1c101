-- Library '.pdf' files at any depth under /landing/library/: not hidden, not empty, first version of each path.
SELECT path, modificationTime, length, content
FROM doc_files
WHERE starts_with(path, '/landing/library/') AND ends_with(path, '.pdf') AND length > 0
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modificationTime) = 1
