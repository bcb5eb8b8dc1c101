-- Listed certification documents with name and size, rewrites included.
SELECT path AS file_path, regexp_extract(path, '[^/]*$') AS file_name, length AS size_bytes, modificationTime AS modified_at
FROM doc_files WHERE starts_with(path, '/landing/equipment_docs/')
