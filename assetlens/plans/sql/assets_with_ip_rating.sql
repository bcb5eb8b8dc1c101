-- needs: equipment_360
-- Distinct assets whose certificate carries IP65.
SELECT DISTINCT asset_id, manufacturer, equipment_type, facility_name, certification_id
FROM equipment_360 WHERE certified_ip_rating = 'IP65'
