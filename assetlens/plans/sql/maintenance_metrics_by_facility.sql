-- needs: equipment_360, maintenance_per_asset
-- Maintenance measures per facility: asset-view rows joined to one maintenance row per asset.
WITH j AS (
  SELECT e.facility_name, m.*,
         round(m.total_maintenance_cost_usd * 100)::HUGEINT AS cost_c,
         round(m.avg_labor_hours_per_wo * 10)::HUGEINT AS avg_labor_t
  FROM equipment_360 e LEFT JOIN maintenance_per_asset m ON e.asset_id = m.asset_id
)
SELECT j.facility_name,
       sum(total_work_orders)::BIGINT AS total_work_orders,
       sum(open_work_orders)::BIGINT AS open_work_orders,
       sum(completed_work_orders)::BIGINT AS completed_work_orders,
       sum(emergency_repairs)::BIGINT AS emergency_repairs,
       sum(corrective_repairs)::BIGINT AS corrective_repairs,
       sum(preventive_maintenance_count)::BIGINT AS preventive_maintenance_count,
       round(sum(total_maintenance_cost_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_maintenance_cost_usd,
       (sign(sum(cost_c)) * ((2 * abs(sum(cost_c)) + count(cost_c)) // (2 * count(cost_c))) / 100.0)::DOUBLE AS avg_maintenance_cost_per_asset_usd,
       round(sum(total_parts_cost_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_parts_cost_usd,
       round(sum(total_labor_hours::DECIMAL(38,10)), 1)::DOUBLE AS total_labor_hours,
       (sign(sum(avg_labor_t)) * ((2 * abs(sum(avg_labor_t)) + count(avg_labor_t)) // (2 * count(avg_labor_t))) / 10.0)::DOUBLE AS avg_labor_hours_per_work_order,
       round(sum(total_downtime_hours::DECIMAL(38,10)), 1)::DOUBLE AS total_downtime_hours,
       sum(critical_priority_count)::BIGINT AS critical_priority_work_orders,
       sum(high_priority_count)::BIGINT AS high_priority_work_orders
FROM j
GROUP BY j.facility_name
