-- Every content element of every prepared document, typed.
WITH d AS (
  SELECT path, modificationTime, length,
         json_extract_string(prepared, '$.document.source_uri') AS source_uri,
         CASE WHEN json_type(prepared, '$.document.contents') = 'ARRAY' THEN json_extract(prepared, '$.document.contents[*]') END AS contents
  FROM prepared_search
), c AS (
  SELECT path, modificationTime, length, source_uri, unnest(contents) AS e FROM d
)
SELECT json_extract_string(e, '$.chunk_id') AS chunk_id,
       TRY_CAST(json_extract(e, '$.chunk_position') AS INTEGER) AS chunk_position,
       json_extract_string(e, '$.chunk_to_retrieve') AS chunk_to_retrieve,
       json_extract_string(e, '$.chunk_to_embed') AS chunk_to_embed,
       CASE WHEN json_type(e, '$.pages') IS NOT NULL AND json_type(e, '$.pages') <> 'NULL' THEN json_extract(e, '$.pages')::VARCHAR END AS chunk_pages,
       source_uri,
       {'path': path, 'modificationTime': modificationTime, 'length': length} AS file_metadata
FROM c
