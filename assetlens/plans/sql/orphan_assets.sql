-- Inventory rows whose facility is NULL or unknown, repeats kept.
SELECT asset_id, facility_id, manufacturer, equipment_type, exported_at
FROM equipment_inventory i
WHERE NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = i.facility_id)
