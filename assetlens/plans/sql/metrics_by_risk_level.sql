-- needs: equipment_360, maintenance_per_asset
-- Asset counts and maintenance totals per joined risk level.
SELECT m.risk_level,
       count(*)::BIGINT AS total_assets,
       count(*) FILTER (WHERE e.has_certification)::BIGINT AS certified_assets,
       sum(m.total_work_orders)::BIGINT AS total_work_orders,
       sum(m.open_work_orders)::BIGINT AS open_work_orders,
       sum(m.emergency_repairs)::BIGINT AS emergency_repairs,
       round(sum(m.total_maintenance_cost_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_maintenance_cost_usd,
       round(sum(m.total_labor_hours::DECIMAL(38,10)), 1)::DOUBLE AS total_labor_hours,
       round(sum(m.total_downtime_hours::DECIMAL(38,10)), 1)::DOUBLE AS total_downtime_hours
FROM equipment_360 e LEFT JOIN maintenance_per_asset m ON e.asset_id = m.asset_id
GROUP BY m.risk_level
