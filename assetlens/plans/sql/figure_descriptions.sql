-- needs: silver_reports, equipment_reply_fields, equipment_catalog
-- One row per figure of each silver row, paired with every catalog row of the same file.
SELECT s.file_path, s.file_name, (x.i - 1)::INTEGER AS figure_index, s.figure_descriptions[x.i] AS figure_description,
       c.equipment_name, c.model_number, c.manufacturer
FROM silver_reports s
CROSS JOIN LATERAL (SELECT unnest(range(1, len(s.figure_descriptions) + 1)) AS i) x
LEFT JOIN equipment_catalog c ON s.file_path = c.file_path
WHERE len(s.figure_descriptions) > 0
