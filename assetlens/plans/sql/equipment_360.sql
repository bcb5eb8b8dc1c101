-- needs: equipment_catalog, typed_contracts
-- Asset view as of 2026-02-17: inner facility join, left certificate and contract joins, fan-out kept.
SELECT i.asset_id, i.serial_number, i.model_number AS inventory_model_number, i.equipment_type,
       i.equipment_type_code, i.manufacturer, i.facility_id, f.facility_name, f.city, f.state_province,
       f.country, f.region, f.facility_type, i.operational_status, i.install_location, i.voltage_rating,
       i.ip_rating AS inventory_ip_rating, i.purchase_date, i.purchase_price_usd, i.warranty_expiration,
       i.last_inspection_date, i.next_inspection_due,
       CASE WHEN i.warranty_expiration < DATE '2026-02-17' THEN 'Expired'
            WHEN i.warranty_expiration < DATE '2026-02-17' + 90 THEN 'Expiring Soon' ELSE 'Active' END AS warranty_status,
       CASE WHEN i.next_inspection_due < DATE '2026-02-17' THEN 'Overdue'
            WHEN i.next_inspection_due < DATE '2026-02-17' + 30 THEN 'Due Soon' ELSE 'Current' END AS inspection_status,
       c.certification_id, c.certification_status, c.safety_rating, c.ip_rating AS certified_ip_rating,
       c.material_type, c.weight_kg, c.operating_temp_min_c, c.operating_temp_max_c, c.compliance_standards,
       c.model_number AS certified_model_number, c.file_name AS certification_document,
       c.certification_id IS NOT NULL AS has_certification,
       k.contract_id, k.contract_type, k.contract_status, k.sla_response_hours,
       k.annual_value_usd AS contract_annual_value_usd
FROM equipment_inventory i
JOIN facilities f ON i.facility_id = f.facility_id
LEFT JOIN equipment_catalog c ON i.manufacturer = c.manufacturer AND i.equipment_type = c.equipment_type
LEFT JOIN typed_contracts k ON i.manufacturer = k.manufacturer
