-- needs: equipment_360
-- Rows and distinct assets by certification status at Tarrin Vale Works.
SELECT certification_status, count(*)::BIGINT AS total_assets, count(DISTINCT asset_id)::BIGINT AS distinct_assets
FROM equipment_360 WHERE facility_name = 'Tarrin Vale Works'
GROUP BY certification_status
