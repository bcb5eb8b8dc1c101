-- needs: equipment_360, maintenance_per_asset
-- All 37 measures per facility name: asset-view rows joined to one maintenance row per asset.
SELECT e.facility_name,
       count(*)::BIGINT AS total_assets,
       count(*) FILTER (WHERE e.operational_status = 'Active')::BIGINT AS active_assets,
       count(*) FILTER (WHERE e.operational_status = 'Under Maintenance')::BIGINT AS under_maintenance_assets,
       count(*) FILTER (WHERE e.operational_status = 'Decommissioned')::BIGINT AS decommissioned_assets,
       count(*) FILTER (WHERE e.has_certification)::BIGINT AS certified_assets,
       count(*) FILTER (WHERE NOT e.has_certification)::BIGINT AS uncertified_assets,
       count(*) FILTER (WHERE e.certification_status = 'PASS')::BIGINT AS pass_count,
       count(*) FILTER (WHERE e.certification_status = 'CONDITIONAL')::BIGINT AS conditional_count,
       ((2000 * count(*) FILTER (WHERE e.certification_status = 'PASS') + nullif(count(*) FILTER (WHERE e.has_certification), 0)) // (2 * nullif(count(*) FILTER (WHERE e.has_certification), 0)) / 10.0)::DOUBLE AS pass_rate,
       round(sum(e.purchase_price_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_purchase_value_usd,
       (sign(sum(round((e.purchase_price_usd) * 100)::HUGEINT)) * ((2 * abs(sum(round((e.purchase_price_usd) * 100)::HUGEINT)) + count(round((e.purchase_price_usd) * 100)::HUGEINT)) // (2 * count(round((e.purchase_price_usd) * 100)::HUGEINT))) / 100.0)::DOUBLE AS avg_purchase_price_usd,
       round(sum(DISTINCT e.contract_annual_value_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_contract_value_usd,
       count(*) FILTER (WHERE e.warranty_status = 'Expired')::BIGINT AS expired_warranties,
       count(*) FILTER (WHERE e.warranty_status = 'Expiring Soon')::BIGINT AS warranties_expiring_soon,
       count(*) FILTER (WHERE e.inspection_status = 'Overdue')::BIGINT AS overdue_inspections,
       count(*) FILTER (WHERE e.inspection_status = 'Due Soon')::BIGINT AS inspections_due_soon,
       (sign(sum(round((e.weight_kg) * 10)::HUGEINT)) * ((2 * abs(sum(round((e.weight_kg) * 10)::HUGEINT)) + count(round((e.weight_kg) * 10)::HUGEINT)) // (2 * count(round((e.weight_kg) * 10)::HUGEINT))) / 10.0)::DOUBLE AS average_weight_kg,
       (sign(sum(round((e.operating_temp_max_c - e.operating_temp_min_c) * 10)::HUGEINT)) * ((2 * abs(sum(round((e.operating_temp_max_c - e.operating_temp_min_c) * 10)::HUGEINT)) + count(round((e.operating_temp_max_c - e.operating_temp_min_c) * 10)::HUGEINT)) // (2 * count(round((e.operating_temp_max_c - e.operating_temp_min_c) * 10)::HUGEINT))) / 10.0)::DOUBLE AS avg_operating_temp_range_c,
       count(DISTINCT e.facility_name)::BIGINT AS distinct_facilities,
       count(DISTINCT e.manufacturer)::BIGINT AS distinct_manufacturers,
       sum(m.total_work_orders)::BIGINT AS total_work_orders,
       sum(m.open_work_orders)::BIGINT AS open_work_orders,
       sum(m.completed_work_orders)::BIGINT AS completed_work_orders,
       sum(m.emergency_repairs)::BIGINT AS emergency_repairs,
       sum(m.corrective_repairs)::BIGINT AS corrective_repairs,
       sum(m.preventive_maintenance_count)::BIGINT AS preventive_maintenance_count,
       round(sum(m.total_maintenance_cost_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_maintenance_cost_usd,
       (sign(sum(round((m.total_maintenance_cost_usd) * 100)::HUGEINT)) * ((2 * abs(sum(round((m.total_maintenance_cost_usd) * 100)::HUGEINT)) + count(round((m.total_maintenance_cost_usd) * 100)::HUGEINT)) // (2 * count(round((m.total_maintenance_cost_usd) * 100)::HUGEINT))) / 100.0)::DOUBLE AS avg_maintenance_cost_per_asset_usd,
       round(sum(m.total_parts_cost_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_parts_cost_usd,
       round(sum(m.total_labor_hours::DECIMAL(38,10)), 1)::DOUBLE AS total_labor_hours,
       (sign(sum(round((m.avg_labor_hours_per_wo) * 10)::HUGEINT)) * ((2 * abs(sum(round((m.avg_labor_hours_per_wo) * 10)::HUGEINT)) + count(round((m.avg_labor_hours_per_wo) * 10)::HUGEINT)) // (2 * count(round((m.avg_labor_hours_per_wo) * 10)::HUGEINT))) / 10.0)::DOUBLE AS avg_labor_hours_per_work_order,
       round(sum(m.total_downtime_hours::DECIMAL(38,10)), 1)::DOUBLE AS total_downtime_hours,
       count(*) FILTER (WHERE m.risk_level LIKE 'HIGH RISK%')::BIGINT AS high_risk_assets,
       count(*) FILTER (WHERE m.risk_level LIKE 'MEDIUM RISK%')::BIGINT AS medium_risk_assets,
       count(*) FILTER (WHERE m.risk_level LIKE 'ELEVATED%')::BIGINT AS elevated_risk_assets,
       sum(m.critical_priority_count)::BIGINT AS critical_priority_work_orders,
       sum(m.high_priority_count)::BIGINT AS high_priority_work_orders
FROM equipment_360 e LEFT JOIN maintenance_per_asset m ON e.asset_id = m.asset_id
GROUP BY e.facility_name
