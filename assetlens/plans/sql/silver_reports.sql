-- Silver rows of parsed reports: error-free documents with derived text, counts and element values.
WITH docs AS (
  SELECT file_path, file_size_bytes, ingested_at, parsed_doc,
         CASE WHEN json_type(parsed_doc, '$.document.elements') = 'ARRAY'
              THEN json_extract(parsed_doc, '$.document.elements[*]') END AS els
  FROM parsed_reports
  WHERE coalesce(json_type(parsed_doc, '$.error_status'), 'NULL') = 'NULL'
)
SELECT file_path, file_size_bytes, ingested_at AS _ingested_at,
       json_extract_string(parsed_doc, '$.metadata.file_metadata.file_name') AS file_name,
       coalesce(array_to_string(list_filter(list_transform(els, lambda e: json_extract_string(e, '$.content')), lambda x: x IS NOT NULL), chr(10) || chr(10)), '') AS document_text,
       json_extract_string(parsed_doc, '$.metadata.version') AS parse_version,
       CASE WHEN json_type(parsed_doc, '$.document.pages') = 'ARRAY' THEN json_array_length(parsed_doc, '$.document.pages')::INTEGER END AS num_pages,
       CASE WHEN els IS NOT NULL THEN len(list_filter(els, lambda e: json_extract_string(e, '$.type') = 'table'))::INTEGER END AS num_tables,
       CASE WHEN els IS NOT NULL THEN len(list_filter(els, lambda e: json_extract_string(e, '$.type') = 'figure'))::INTEGER END AS num_figures,
       CASE WHEN els IS NOT NULL THEN len(list_filter(els, lambda e: json_extract_string(e, '$.type') = 'text'))::INTEGER END AS num_text_blocks,
       list_transform(list_filter(els, lambda e: json_extract_string(e, '$.type') = 'table'), lambda e: json_extract_string(e, '$.content')) AS table_contents,
       list_transform(list_filter(els, lambda e: json_extract_string(e, '$.type') = 'figure'), lambda e: json_extract_string(e, '$.description')) AS figure_descriptions,
       parsed_doc
FROM docs
