-- needs: silver_reports, equipment_reply_fields
-- Each silver row with the fourteen fields of its file's latest equipment reply.
SELECT s.file_path, s.file_name, s.document_text, s.num_pages, s.num_tables, s.num_figures,
       f.equipment_name, f.model_number, f.manufacturer, f.equipment_type, f.certification_id,
       f.certification_status, f.safety_rating, f.material_type, f.weight_kg, f.voltage_rating,
       f.ip_rating, f.operating_temp_min_c, f.operating_temp_max_c, f.compliance_standards,
       s._ingested_at
FROM silver_reports s LEFT JOIN equipment_reply_fields f ON s.file_path = f.file_path
