-- Every equipment reply decoded strictly into the fourteen typed fields.
WITH obj AS (
  SELECT reply_id, file_path, replied_at, reply,
         CASE WHEN json_valid(reply) AND json_type(reply) = 'OBJECT' THEN reply END AS r
  FROM model_replies WHERE field_set = 'equipment'
)
SELECT reply_id, file_path,
       json_extract_string(r, '$.equipment_name') AS equipment_name,
       json_extract_string(r, '$.model_number') AS model_number,
       json_extract_string(r, '$.manufacturer') AS manufacturer,
       json_extract_string(r, '$.equipment_type') AS equipment_type,
       json_extract_string(r, '$.certification_id') AS certification_id,
       json_extract_string(r, '$.certification_status') AS certification_status,
       json_extract_string(r, '$.safety_rating') AS safety_rating,
       json_extract_string(r, '$.material_type') AS material_type,
       CASE WHEN json_type(r, '$.weight_kg') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(r, '$.weight_kg')::DOUBLE END AS weight_kg,
       json_extract_string(r, '$.voltage_rating') AS voltage_rating,
       json_extract_string(r, '$.ip_rating') AS ip_rating,
       CASE WHEN json_type(r, '$.operating_temp_min_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(r, '$.operating_temp_min_c')::DOUBLE END AS operating_temp_min_c,
       CASE WHEN json_type(r, '$.operating_temp_max_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(r, '$.operating_temp_max_c')::DOUBLE END AS operating_temp_max_c,
       json_extract_string(r, '$.compliance_standards') AS compliance_standards
FROM obj
