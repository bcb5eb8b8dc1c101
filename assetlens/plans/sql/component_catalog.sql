-- needs: silver_reports
-- Each silver row with the four component fields of its file's latest component reply.
WITH latest AS (
  SELECT file_path, reply FROM model_replies WHERE field_set = 'component'
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY replied_at DESC, reply_id DESC) = 1
), obj AS (
  SELECT file_path, CASE WHEN json_valid(reply) AND json_type(reply) = 'OBJECT' THEN reply END AS r FROM latest
)
SELECT s.file_path, s.file_name, s.document_text, s.num_pages, s.num_tables, s.num_figures,
       json_extract_string(o.r, '$.model_number') AS model_number,
       json_extract_string(o.r, '$.rated_voltage') AS rated_voltage,
       json_extract_string(o.r, '$.rated_watts') AS rated_watts,
       json_extract_string(o.r, '$.components') AS components,
       s._ingested_at
FROM silver_reports s LEFT JOIN obj o ON s.file_path = o.file_path
