-- needs: maintenance_insights
-- Distinct high-risk rows: conditional certificate with open work orders.
SELECT DISTINCT asset_id, facility_name, manufacturer, equipment_type, certification_id, open_work_orders
FROM maintenance_insights WHERE risk_level LIKE 'HIGH RISK%'
